-- Every sustained sprint.
-- uses: unique_entries
SELECT opta_match_id, period, team, player_key, min(frame_id) AS start_frame, max(frame_id) AS end_frame,
       max(player_speed) AS top_speed_mps, sum(player_speed / 25) AS distance_m,
       start_frame - lag(end_frame) OVER (PARTITION BY track ORDER BY start_frame) - 1 AS recovery_frames
FROM (
    SELECT *, frame_id - row_number() OVER (PARTITION BY track ORDER BY frame_id) AS run
    FROM unique_entries
    WHERE player_speed > 7
)
GROUP BY opta_match_id, period, team, player_key, track, run
HAVING count(*) >= 5
