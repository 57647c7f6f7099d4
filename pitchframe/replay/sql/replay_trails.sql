-- The recent path of the ball and of the focus player in each replay frame.
-- uses: playable_entries, focus_entries
SELECT replay_id, frame_index, f.frame_id,
       list({x: coalesce(f.ball_x, 0), y: coalesce(f.ball_y, 0)})
           OVER (w ROWS greatest(f.ball_tail, 1) - 1 PRECEDING) AS ball_trail,
       list_filter(
           list(CASE WHEN p.is_focus THEN {x: coalesce(p.player_x, 0), y: coalesce(p.player_y, 0)} END)
               OVER (w ROWS greatest(f.focus_tail, 1) - 1 PRECEDING),
           lambda spot: spot IS NOT NULL
       ) AS focus_trail
FROM (SELECT DISTINCT replay_id, frame_index, frame_id, ball_x, ball_y, ball_tail, focus_tail FROM playable_entries) f
LEFT JOIN focus_entries p USING (replay_id, frame_index)
WINDOW w AS (PARTITION BY replay_id ORDER BY frame_index)
