-- What each team looks like in each frame.
-- uses: widened_entries
SELECT opta_match_id, fixture, match_date, period, frame_id, last_touch, team,
       avg(player_x) AS x, avg(player_y) AS y, avg(player_speed) AS speed,
       max(player_x) - min(player_x) AS width, max(player_y) - min(player_y) AS depth,
       count(*) FILTER (player_ball_distance <= 10) AS near,
       count(*) FILTER (player_ball_distance > 10 AND player_ball_distance <= 25) AS ring
FROM widened_entries
GROUP BY ALL
