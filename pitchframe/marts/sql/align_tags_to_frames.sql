-- Each tag with its nearest frame and the positions in it.
-- uses: player_entries
SELECT t.tag_id, t.opta_match_id, t.period, t.action_type, f.frameidx AS frame_id,
       (round(f.gameclock * 1000) - round(t.game_clock * 1000))::BIGINT AS offset_ms,
       f.ball.xyz[1] AS ball_x, f.ball.xyz[2] AS ball_y, p.player_x, p.player_y
FROM tagged_events t
LEFT JOIN tracking_frames f
  ON f.opta_match_id = t.opta_match_id AND f.period = t.period
 AND round(f.gameclock * 1000) BETWEEN round(t.game_clock * 1000) - 500 AND round(t.game_clock * 1000) + 500
LEFT JOIN player_entries p
  ON p.opta_match_id = t.opta_match_id AND p.period = t.period AND p.frame_id = f.frameidx
 AND p.team = t.team AND p.opta_player_id = t.opta_player_id
QUALIFY row_number() OVER (PARTITION BY t.tag_id ORDER BY abs(offset_ms), f.frameidx, p.slot) = 1
