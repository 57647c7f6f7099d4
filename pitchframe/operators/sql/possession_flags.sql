-- Whether each player row is in possession.
-- uses: player_entries, possession_rows
SELECT e.opta_match_id, e.period, e.team, player_key, e.frame_id, slot, run IS NOT NULL AS has_ball_possession
FROM player_entries e LEFT JOIN possession_rows USING (track, pos)
