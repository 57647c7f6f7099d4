-- The last touches before the ball leaves a player at speed.
-- uses: player_entries, rule_firings
SELECT t.opta_match_id, t.period, t.team, t.player_key, t.frame_id, t.slot, t.player_ball_distance,
       r.frame_id AS release_frame_id, r.ball_speed::FLOAT AS release_ball_speed
FROM rule_firings f
JOIN player_entries t ON t.track = f.track AND t.pos = f.pos
JOIN player_entries r ON r.track = f.track AND r.pos = f.release_pos
