-- The distance between the teams' centroids per frame.
-- uses: team_frames
SELECT opta_match_id, h.fixture, h.match_date, period, frame_id,
       sqrt((h.x - a.x) ** 2 + (h.y - a.y) ** 2) AS centroid_distance_m
FROM team_frames h JOIN team_frames a USING (opta_match_id, period, frame_id)
WHERE h.team = 'home' AND a.team = 'away'
