-- Rows, distance and possession per team and ball zone.
-- uses: widened_entries
SELECT opta_match_id, fixture, match_date, team, ball_zone, count(*) AS player_rows,
       avg(player_ball_distance) AS avg_player_ball_distance_m,
       count(*) FILTER (has_ball_possession) AS players_in_possession_radius
FROM widened_entries
GROUP BY ALL
