-- The lean fact table under the example club's settings.
-- uses: player_entries, entry_zones, match_dimension
-- given: match_dimension = club_pitches
SELECT opta_match_id, team, period::TINYINT AS period, frame_id, game_clock::FLOAT AS game_clock,
       wall_clock, live, last_touch, opta_player_id, player_id, player_number::SMALLINT AS player_number,
       player_x::FLOAT AS player_x, player_y::FLOAT AS player_y, player_z::FLOAT AS player_z,
       player_speed::FLOAT AS player_speed,
       CASE WHEN e.player_speed <= 0.3 THEN 'standing'
            WHEN e.player_speed <= 1 THEN 'walking_low_speed'
            WHEN e.player_speed <= 3 THEN 'jogging_moderate_running'
            WHEN e.player_speed <= 4.5 THEN 'running'
            WHEN e.player_speed <= 6.5 THEN 'high_speed_running'
            WHEN e.player_speed > 6.5 THEN 'sprinting' END AS pace_band,
       ball_x::FLOAT AS ball_x, ball_y::FLOAT AS ball_y, ball_z::FLOAT AS ball_z, ball_speed::FLOAT AS ball_speed,
       pitch_length, pitch_width, pitch_zone AS player_area, floor(frame_id / 250)::INT AS frame_bucket,
       coalesce(player_ball_distance <= 1.5, false) AS near_ball
FROM player_entries e JOIN entry_zones USING (track, pos) JOIN match_dimension USING (opta_match_id)
