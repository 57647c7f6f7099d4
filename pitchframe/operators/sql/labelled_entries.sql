-- The rows that carry a label: that of the nearest event, and of its most forceful rule.
-- uses: player_entries, rule_firings
SELECT f.profile_name, e.*, f.label AS event_type, e.pos = f.pos AS is_trigger
FROM rule_firings f
JOIN player_entries e
  ON e.track = f.track
 AND e.pos - f.pos BETWEEN 0 AND persist_frames - 1
 AND e.pos - f.pos = e.frame_id::BIGINT - f.frame_id
QUALIFY row_number() OVER (
    PARTITION BY f.profile_name, e.track, e.pos
    ORDER BY f.pos DESC, min_speed DESC, leaving_distance DESC, frame_sequence, place
) = 1
