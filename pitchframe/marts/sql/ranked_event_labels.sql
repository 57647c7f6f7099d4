-- The rows that each profile labels.
-- uses: labelled_entries
-- given: event_settings = profile_event_settings
SELECT profile_name, opta_match_id, period, team, player_key, opta_player_id, frame_id, slot, event_type, is_trigger
FROM labelled_entries
