-- The curated rows of every requested window.
-- uses: window_entries
SELECT replay_id, frame_index, frame_id, game_clock, team, opta_player_id, player_id, player_name, player_number,
       player_x, player_y, ball_x, ball_y, pitch_zone, player_ball_distance, has_ball_possession, event_type
FROM window_entries
