-- The analyst's fact table, with each player's place in the source list.
-- uses: player_entries, entry_zones, possession_rows, labelled_entries, match_dimension, player_dimension
SELECT opta_match_id, fixture, match_date, team, period::TINYINT AS period, frame_id,
       game_clock::FLOAT AS game_clock, min_split, wall_clock, live, last_touch, opta_player_id, player_id,
       player_name, player_position, player_number::SMALLINT AS player_number,
       player_x::FLOAT AS player_x, player_y::FLOAT AS player_y, player_z::FLOAT AS player_z,
       player_speed::FLOAT AS player_speed, player_speed_band,
       ball_x::FLOAT AS ball_x, ball_y::FLOAT AS ball_y, ball_z::FLOAT AS ball_z, ball_speed::FLOAT AS ball_speed,
       coalesce(pitch_length, 105)::FLOAT AS pitch_length, coalesce(pitch_width, 68)::FLOAT AS pitch_width,
       pitch_zone, ball_zone, frame_bucket, player_ball_distance, run IS NOT NULL AS has_ball_possession,
       event_type, slot
FROM player_entries
JOIN entry_zones USING (track, pos)
LEFT JOIN (SELECT track, pos, run FROM possession_rows) USING (track, pos)
LEFT JOIN (SELECT track, pos, event_type FROM labelled_entries) USING (track, pos)
LEFT JOIN match_dimension USING (opta_match_id)
LEFT JOIN (SELECT * EXCLUDE (team) FROM player_dimension) USING (opta_match_id, opta_player_id)
