-- The frames at which the focus player's possession changes.
-- uses: focus_entries
SELECT replay_id, frame_id, game_clock, player_ball_distance AS distance_to_ball, has_ball_possession
FROM focus_entries
QUALIFY has_ball_possession IS DISTINCT FROM lag(has_ball_possession) OVER (PARTITION BY replay_id ORDER BY frame_id)
