-- The first row of each identified player in each frame.
-- uses: player_entries
SELECT *, count(*) OVER (PARTITION BY track, frame_id) AS copies
FROM player_entries
WHERE player_key <> '__unknown_player__'
QUALIFY row_number() OVER (PARTITION BY track, frame_id ORDER BY slot) = 1
