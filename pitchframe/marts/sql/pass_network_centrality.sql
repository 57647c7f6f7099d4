-- Twenty iterations of weighted PageRank on each team's passes.
-- uses: pass_network
WITH RECURSIVE players AS (
    SELECT opta_match_id, team, player_key, sum(made)::BIGINT AS passes_made, sum(received)::BIGINT AS passes_received,
           count(*) OVER (PARTITION BY opta_match_id, team) AS n
    FROM (SELECT opta_match_id, team, passer AS player_key, passes AS made, 0 AS received FROM pass_network
          UNION ALL
          SELECT opta_match_id, team, receiver, 0, passes FROM pass_network)
    GROUP BY opta_match_id, team, player_key
), shares AS (
    SELECT a.opta_match_id, a.team, a.n, a.player_key, b.player_key AS taker,
           if(a.passes_made = 0, 1 / a.n, coalesce(passes, 0) / a.passes_made) AS share
    FROM players a
    JOIN players b ON b.opta_match_id = a.opta_match_id AND b.team = a.team
    LEFT JOIN pass_network e
      ON e.opta_match_id = a.opta_match_id AND e.team = a.team AND passer = a.player_key AND receiver = b.player_key
), scores AS (
    SELECT 0 AS iteration, opta_match_id, team, player_key, 1 / n AS score FROM players
    UNION ALL
    SELECT iteration + 1, opta_match_id, team, taker, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN shares USING (opta_match_id, team, player_key)
    WHERE iteration < 20
    GROUP BY iteration, opta_match_id, team, taker, n
)
SELECT opta_match_id, team, player_key, score AS centrality, passes_made, passes_received
FROM scores JOIN players USING (opta_match_id, team, player_key)
WHERE iteration = 20
