-- The event label of each player row.
-- uses: player_entries, labelled_entries
SELECT e.opta_match_id, e.period, e.team, e.player_key, e.frame_id, e.slot, event_type
FROM player_entries e LEFT JOIN labelled_entries USING (track, pos)
