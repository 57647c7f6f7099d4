-- Thirty iterations of each zone's chance to lead into the attacking box.
-- uses: ball_zone_transitions
WITH RECURSIVE zones AS (
    SELECT team, ball_zone, sum(moves)::BIGINT AS moves, starts_with(ball_zone, 'att_box') AS is_box
    FROM (SELECT team, from_zone AS ball_zone, moves FROM ball_zone_transitions
          UNION ALL
          SELECT team, to_zone, 0 FROM ball_zone_transitions WHERE to_zone <> 'lost')
    GROUP BY team, ball_zone
), chances AS (
    SELECT a.team, a.ball_zone AS origin, a.is_box, b.ball_zone,
           coalesce(sum(t.moves) / a.moves, 0) AS chance
    FROM zones a
    JOIN zones b ON b.team = a.team
    LEFT JOIN ball_zone_transitions t ON t.team = a.team AND from_zone = a.ball_zone AND to_zone = b.ball_zone
    GROUP BY a.team, a.ball_zone, a.is_box, a.moves, b.ball_zone
), worth AS (
    SELECT 0 AS iteration, team, ball_zone, is_box::DOUBLE AS reach_chance FROM zones
    UNION ALL
    SELECT iteration + 1, team, origin, if(is_box, 1, sum(chance * reach_chance))
    FROM worth JOIN chances USING (team, ball_zone)
    WHERE iteration < 30
    GROUP BY iteration, team, origin, is_box
)
SELECT team, ball_zone, reach_chance, moves FROM worth JOIN zones USING (team, ball_zone) WHERE iteration = 30
