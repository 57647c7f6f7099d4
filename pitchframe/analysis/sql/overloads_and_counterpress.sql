-- The side in possession against the other, per frame.
-- uses: team_frames
SELECT opta_match_id, p.fixture, p.match_date, period, frame_id, p.team AS possession_team,
       p.near AS support_near_ball, p.ring AS support_second_ring,
       d.near AS counterpress_near_ball, d.ring AS defending_second_ring, p.near - d.near AS overload_delta_10m,
       p.width AS possession_team_width_m, p.depth AS possession_team_depth_m,
       d.width AS defending_team_width_m, d.depth AS defending_team_depth_m,
       p.speed AS possession_avg_speed_mps, d.speed AS defending_avg_speed_mps
FROM team_frames p JOIN team_frames d USING (opta_match_id, period, frame_id)
WHERE p.team = p.last_touch AND d.team <> p.team
