-- The player rows that lie in a spell of possession.
-- uses: unique_entries
SELECT *
FROM (
    SELECT *, frame_id - row_number() OVER (PARTITION BY track ORDER BY frame_id) AS run
    FROM unique_entries
    WHERE player_ball_distance <= 1.75
)
QUALIFY count(*) OVER (PARTITION BY track, run) >= 5
