-- Movement and lanes of players whose team has the ball.
-- uses: widened_entries
SELECT opta_match_id, fixture, match_date, team, player_name, player_position, count(*) AS off_ball_frames,
       avg(player_speed) AS avg_off_ball_speed_mps, avg(player_ball_distance) AS avg_distance_to_ball_m,
       avg(sideways) AS avg_lane_offset_m, count(*) FILTER (sideways::FLOAT <= 8) AS same_lane_frames,
       count(*) FILTER (sideways::FLOAT > 8 AND sideways::FLOAT <= 18) AS adjacent_lane_frames
FROM (SELECT *, abs(player_y - ball_y) AS sideways FROM widened_entries)
WHERE team = last_touch AND NOT has_ball_possession AND player_name IS NOT NULL
GROUP BY ALL
