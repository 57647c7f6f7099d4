-- Distance to the ball and speed per named player.
-- uses: widened_entries
SELECT opta_match_id, fixture, match_date, player_name, player_position,
       avg(player_ball_distance) AS avg_distance_to_ball_m, avg(player_speed) AS avg_player_speed_mps,
       count(*) FILTER (player_ball_distance <= 5) AS frames_within_5m,
       count(*) FILTER (player_ball_distance <= 10) AS frames_within_10m
FROM widened_entries
GROUP BY ALL
