-- The passes between each two teammates.
-- uses: possession_spells
SELECT opta_match_id, team, earlier.player_key AS passer, player_key AS receiver, count(*) AS passes,
       avg(sqrt((start_x - earlier.end_x) ** 2 + (start_y - earlier.end_y) ** 2)) AS avg_length_m
FROM (
    SELECT *, lag(s) OVER (
        PARTITION BY opta_match_id, period ORDER BY start_frame, end_frame, team, player_key
    ) AS earlier
    FROM possession_spells s
)
WHERE earlier.team = team AND earlier.player_key <> player_key
  AND start_frame::BIGINT - earlier.end_frame BETWEEN 1 AND 125
GROUP BY ALL
