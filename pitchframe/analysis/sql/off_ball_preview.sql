-- The first 200 rows of the off-ball analysis.
-- uses: off_ball_support
SELECT row_number() OVER (
           ORDER BY match_date NULLS LAST, fixture NULLS LAST, off_ball_frames DESC,
                    avg_off_ball_speed_mps DESC NULLS LAST, opta_match_id, team, player_name, player_position NULLS LAST
       )::INT AS preview_rank, *
FROM off_ball_support
QUALIFY preview_rank <= 200
