-- The playback time of each replay frame, worked out one frame after the other.
-- uses: window_entries
WITH RECURSIVE offsets AS (
    SELECT replay_id, frame_index, frame_id, greatest(fps, 1) AS rate,
           CASE WHEN bool_and(game_clock IS NOT NULL) OVER request THEN 'game_clock'
                WHEN bool_and(wall_clock IS NOT NULL) OVER request THEN 'wall_clock' ELSE 'index' END AS time_source,
           CASE time_source
               WHEN 'game_clock' THEN game_clock::DOUBLE - first(game_clock::DOUBLE) OVER (request ORDER BY frame_index)
               WHEN 'wall_clock' THEN (wall_clock - first(wall_clock) OVER (request ORDER BY frame_index)) / 1000
               ELSE frame_index / rate END AS elapsed
    FROM (SELECT DISTINCT replay_id, frame_index, frame_id, fps, game_clock, wall_clock FROM window_entries)
    WINDOW request AS (PARTITION BY replay_id)
), walk AS (
    SELECT replay_id, frame_index, frame_id, time_source, 0::DOUBLE AS time_s FROM offsets WHERE frame_index = 0
    UNION ALL
    SELECT o.replay_id, o.frame_index, o.frame_id, o.time_source, if(elapsed > time_s, elapsed, time_s + 1 / rate)
    FROM walk JOIN offsets o ON o.replay_id = walk.replay_id AND o.frame_index = walk.frame_index + 1
)
SELECT * FROM walk
