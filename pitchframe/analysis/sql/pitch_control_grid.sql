-- The grid points that each team is nearer to, per frame.
-- uses: widened_entries
SELECT opta_match_id, fixture, match_date, period, frame_id,
       count(*) FILTER (home < away) AS home_controlled_cells, count(*) FILTER (away < home) AS away_controlled_cells,
       avg(home - away) AS avg_home_advantage_m
FROM (
    SELECT opta_match_id, fixture, match_date, period, frame_id, a, b,
           min(gap) FILTER (team = 'home') AS home, min(gap) FILTER (team = 'away') AS away
    FROM (
        SELECT *, sqrt((player_x - a * pitch_length / 2) ** 2 + (player_y - b * pitch_width / 2) ** 2) AS gap
        FROM widened_entries, unnest([-0.4, -0.2, 0, 0.2, 0.4]) along(a), unnest([-0.3, 0, 0.3]) across(b)
    )
    GROUP BY ALL
)
GROUP BY ALL
