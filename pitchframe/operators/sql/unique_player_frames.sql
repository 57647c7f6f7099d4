-- Exactly one row per identified player and frame.
-- uses: unique_entries
SELECT * EXCLUDE (frame_bucket, min_split, player_ball_distance, player_speed_band, track, pos)
FROM unique_entries
