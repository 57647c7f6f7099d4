-- Each team's smallest distance to the ball per frame.
-- uses: curate_denormalized
SELECT opta_match_id, fixture, match_date, period::INT AS period, frame_id, team,
       min(player_ball_distance) AS nearest_player_to_ball_m
FROM curate_denormalized
GROUP BY ALL
