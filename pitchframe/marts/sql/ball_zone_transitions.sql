-- The ball's moves from zone to zone.
-- uses: curate_denormalized
WITH held AS (
    SELECT DISTINCT opta_match_id, period, frame_id, team, ball_zone
    FROM curate_denormalized
    WHERE live AND ball_x IS NOT NULL AND ball_y IS NOT NULL AND team = last_touch
)
SELECT *, moves / sum(moves) OVER (PARTITION BY opta_match_id, team, from_zone) AS share
FROM (
    SELECT a.opta_match_id, a.team, a.ball_zone AS from_zone, if(a.team = b.team, b.ball_zone, 'lost') AS to_zone,
           count(*) AS moves
    FROM held a
    JOIN held b ON b.opta_match_id = a.opta_match_id AND b.period = a.period AND b.frame_id = a.frame_id::BIGINT + 1
    WHERE a.team <> b.team OR a.ball_zone <> b.ball_zone
    GROUP BY ALL
)
