-- What each profile's possession thresholds find in each match.
-- uses: possession_rows
-- given: possession_settings = profile_possession_settings
SELECT profile_name, opta_match_id, count(track) AS possession_rows, count(DISTINCT track || '#' || run) AS runs,
       count(*) FILTER (team = last_touch) AS agreeing_rows,
       count(DISTINCT (period, frame_id)) FILTER (teams = 2) AS contested_frames
FROM (SELECT DISTINCT profile_name, opta_match_id FROM threshold_profiles, tracking_frames)
LEFT JOIN (
    SELECT *, count(DISTINCT team) OVER (PARTITION BY profile_name, opta_match_id, period, frame_id) AS teams
    FROM possession_rows
) USING (profile_name, opta_match_id)
GROUP BY profile_name, opta_match_id
