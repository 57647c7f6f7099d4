-- Each profile's detections against the tagged kicks.
-- uses: ranked_event_labels, align_tags_to_frames
WITH detected AS (
    SELECT DISTINCT profile_name, opta_match_id, period, team, opta_player_id, frame_id
    FROM ranked_event_labels
    WHERE is_trigger AND opta_player_id IS NOT NULL
), kicked AS (
    SELECT DISTINCT tag_id, t.opta_match_id, t.period, team, opta_player_id, frame_id AS kick_frame
    FROM tagged_events t JOIN align_tags_to_frames USING (tag_id)
    WHERE t.action_type IN ('pass', 'shot', 'clearance')
      AND team IS NOT NULL AND opta_player_id IS NOT NULL AND frame_id IS NOT NULL
), agreed AS (
    SELECT profile_name, d AS detection, tag_id
    FROM detected d JOIN kicked USING (opta_match_id, period, team, opta_player_id)
    WHERE abs(frame_id::BIGINT - kick_frame) <= 12
)
SELECT *, confirmed / nullif(detections, 0) AS precision_share, found / nullif(kicks, 0) AS recall_share
FROM (
    SELECT profile_name,
           (SELECT count(*) FROM detected d WHERE d.profile_name = p.profile_name) AS detections,
           (SELECT count(DISTINCT detection) FROM agreed a WHERE a.profile_name = p.profile_name) AS confirmed,
           (SELECT count(*) FROM kicked) AS kicks,
           (SELECT count(DISTINCT tag_id) FROM agreed a WHERE a.profile_name = p.profile_name) AS found
    FROM threshold_profiles p
)
