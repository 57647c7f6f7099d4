-- The rows of each request's window, and whether they are the focus player's.
-- uses: ordered_entries
SELECT *, (earlier // greatest(step, 1))::INT AS frame_index,
       focus_opta_player_id IS NOT NULL OR coalesce(focus_player_id, '') <> ''
           OR coalesce(focus_player_name, '') <> '' AS has_focus,
       coalesce(CASE WHEN focus_opta_player_id IS NOT NULL THEN opta_player_id = focus_opta_player_id
                     WHEN focus_player_id <> '' THEN player_id = focus_player_id
                     WHEN focus_player_name <> '' THEN replace(lower(trim(player_name)), 'ß', 'ss')
                                                     = replace(lower(trim(focus_player_name)), 'ß', 'ss')
                END, false) AS is_focus
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY replay_id ORDER BY frame_id) - 1 AS earlier
    FROM replay_requests JOIN ordered_entries USING (opta_match_id, period)
    WHERE (live OR NOT only_live)
      AND if(clock_start IS NULL AND clock_end IS NULL,
             frame_id BETWEEN frame_start
                 AND coalesce(frame_end, frame_start + greatest(max_frames, 1)::BIGINT * greatest(step, 1) - 1),
             game_clock BETWEEN coalesce(clock_start::FLOAT, game_clock) AND coalesce(clock_end::FLOAT, game_clock))
)
WHERE earlier % greatest(step, 1) = 0
