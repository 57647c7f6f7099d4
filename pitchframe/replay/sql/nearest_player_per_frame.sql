-- The row nearest to the ball in each frame.
-- uses: ordered_entries
SELECT opta_match_id, period, frame_id, team, opta_player_id, player_id, player_name, player_number,
       player_ball_distance, has_ball_possession
FROM ordered_entries
WHERE player_ball_distance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY opta_match_id, period, frame_id ORDER BY player_ball_distance, place) = 1
