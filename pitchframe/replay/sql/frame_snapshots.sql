-- One row per frame, with the players of each team in replay order.
-- uses: ordered_entries
SELECT opta_match_id, period, frame_id, game_clock, wall_clock, coalesce(live, false) AS live, last_touch,
       coalesce(ball_x, 0) AS ball_x, coalesce(ball_y, 0) AS ball_y, ball_z, ball_speed,
       list(entry ORDER BY place) FILTER (team = 'home') AS home,
       list(entry ORDER BY place) FILTER (team = 'away') AS away
FROM (
    SELECT *, {replay_key: replay_key, name: player_name, number: player_number, x: coalesce(player_x, 0),
               y: coalesce(player_y, 0), speed: player_speed, distance_to_ball: player_ball_distance,
               has_ball_possession: has_ball_possession} AS entry
    FROM ordered_entries
)
GROUP BY ALL
