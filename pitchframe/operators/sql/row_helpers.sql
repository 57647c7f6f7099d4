-- The helpers that follow from a single row.
-- uses: player_entries
SELECT opta_match_id, period, team, frame_id, slot, frame_bucket, min_split, player_ball_distance, player_speed_band
FROM player_entries
