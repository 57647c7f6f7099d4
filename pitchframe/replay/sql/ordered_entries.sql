-- The curated rows with their replay key and their place in the replay order of their frame.
-- uses: curated_entries
SELECT * REPLACE (period::INT AS period, player_number::INT AS player_number),
       team || '::' || coalesce(nullif(player_id, ''), nullif(opta_player_id, 0)::VARCHAR,
                                nullif(player_number, 0)::VARCHAR, nullif(player_name, ''), 'unknown') AS replay_key,
       row_number() OVER (
           PARTITION BY opta_match_id, period, frame_id
           ORDER BY team, player_number NULLS FIRST, player_id NULLS FIRST, slot, has_ball_possession
       ) AS place
FROM curated_entries
