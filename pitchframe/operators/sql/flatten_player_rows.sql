-- One row per listed player, with raw values.
-- uses: player_entries
SELECT * EXCLUDE (frame_bucket, min_split, player_ball_distance, player_speed_band, track, pos)
FROM player_entries
