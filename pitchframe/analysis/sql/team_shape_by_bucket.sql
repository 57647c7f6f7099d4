-- Each team's extent and centroid per frame bucket.
-- uses: widened_entries
SELECT opta_match_id, fixture, match_date, period, frame_bucket, team,
       max(player_x) - min(player_x) AS team_width_m, max(player_y) - min(player_y) AS team_depth_m,
       avg(player_x) AS team_centroid_x_m, avg(player_y) AS team_centroid_y_m
FROM widened_entries
GROUP BY ALL
