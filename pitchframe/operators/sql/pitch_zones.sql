-- The zones of player and ball, in each team's direction of attack.
-- uses: player_entries, entry_zones
SELECT opta_match_id, period, team, frame_id, slot, pitch_zone, ball_zone
FROM player_entries JOIN entry_zones USING (track, pos)
