-- One row per spell of possession.
-- uses: spell_entries
SELECT opta_match_id, period, team, player_key, min(frame_id) AS start_frame, max(frame_id) AS end_frame,
       count(*) AS frames, arg_min(player_x, frame_id) AS start_x, arg_min(player_y, frame_id) AS start_y,
       arg_max(player_x, frame_id) AS end_x, arg_max(player_y, frame_id) AS end_y
FROM spell_entries
GROUP BY opta_match_id, period, team, player_key, run
