-- The current and the older export under one schema.
-- uses: widened_entries
SELECT * EXCLUDE (min_split) FROM widened_entries
UNION ALL BY NAME
SELECT * EXCLUDE (opta_id), opta_id AS opta_player_id, false AS live, false AS has_ball_possession,
       105 AS pitch_length, 68 AS pitch_width
FROM legacy_rows
