-- The player to highlight in each replay frame.
-- uses: playable_entries
SELECT replay_id, frame_index, frame_id,
       CASE WHEN is_focus THEN 'focus' WHEN NOT is_focus THEN 'nearest' ELSE 'none' END AS chosen_by, team,
       coalesce(nullif(player_name, ''), nullif(player_id, ''), nullif(opta_player_id, 0)::VARCHAR) AS label,
       player_ball_distance AS distance_to_ball, has_ball_possession
FROM (SELECT DISTINCT replay_id, frame_index, frame_id FROM playable_entries)
LEFT JOIN (
    SELECT * FROM playable_entries
    WHERE is_focus OR player_ball_distance IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY replay_id, frame_index ORDER BY if(is_focus, -1, player_ball_distance), place
    ) = 1
) USING (replay_id, frame_index, frame_id)
