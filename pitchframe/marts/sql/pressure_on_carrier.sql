-- The opponents around the player in possession.
-- uses: spell_entries, unique_entries
SELECT opta_match_id, period, team, player_key, frame_id, first(opponent ORDER BY gap, opponent) AS nearest_opponent,
       min(gap) AS nearest_opponent_m, count(*) FILTER (gap <= 5) AS pressing_players
FROM (
    SELECT c.*, o.player_key AS opponent,
           sqrt((o.player_x - c.player_x) ** 2 + (o.player_y - c.player_y) ** 2)::FLOAT AS gap
    FROM spell_entries c
    LEFT JOIN unique_entries o
      ON o.opta_match_id = c.opta_match_id AND o.period = c.period AND o.frame_id = c.frame_id
     AND o.team <> c.team AND o.player_x IS NOT NULL AND o.player_y IS NOT NULL
)
GROUP BY ALL
