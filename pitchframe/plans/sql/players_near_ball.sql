-- Players within 5 m of the ball in their attacking zones.
-- uses: curate_denormalized
SELECT opta_match_id, fixture, period, team, frame_bucket, frame_id, opta_player_id, player_id, player_name,
       pitch_zone, ball_zone, player_ball_distance
FROM curate_denormalized
WHERE player_ball_distance <= 5 AND starts_with(ball_zone, 'att_')
