-- Time and distance per player, five-minute split and speed band.
-- uses: unique_entries
SELECT *, frames / sum(frames) OVER (PARTITION BY opta_match_id, period, team, player_key, min_split) AS time_share
FROM (
    SELECT opta_match_id, period, team, player_key, min_split, player_speed_band,
           count(*) AS frames, count(*) / 25 AS seconds, sum(player_speed / 25) AS distance_m
    FROM unique_entries
    WHERE live AND game_clock IS NOT NULL AND player_speed IS NOT NULL
    GROUP BY ALL
)
