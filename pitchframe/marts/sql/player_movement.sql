-- Time and distance since the frame before, per player and frame.
-- uses: unique_entries
SELECT e.opta_match_id, e.period, e.team, e.player_key, e.frame_id,
       round(e.game_clock - p.game_clock, 3) AS time_delta, if(e.live, time_delta, 0) AS live_time_delta,
       sqrt((e.player_x - p.player_x) ** 2 + (e.player_y - p.player_y) ** 2) AS step_m,
       coalesce(sum(step_m) OVER (PARTITION BY e.track ORDER BY e.frame_id), 0) AS distance_so_far_m,
       coalesce(e.player_speed > 7, false) AS is_sprint
FROM unique_entries e LEFT JOIN unique_entries p ON p.track = e.track AND p.frame_id = e.frame_id::BIGINT - 1
