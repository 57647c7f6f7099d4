-- The ball and the players at each tick of each replay.
-- uses: replay_timeline, window_entries
WITH ticks AS (
    SELECT *, tick / rate AS tick_s
    FROM (
        SELECT *, unnest(range(ceil(last_s * rate)::BIGINT + 2)) AS tick
        FROM (SELECT replay_id, greatest(fps, 1) AS rate, max(time_s) AS last_s
              FROM replay_timeline JOIN replay_requests USING (replay_id) GROUP BY ALL)
    )
    WHERE tick_s <= last_s + 1e-9
), pairs AS (
    SELECT *, coalesce(lead(frame_index) OVER w, frame_index) AS later_index,
           coalesce(lead(time_s) OVER w, time_s) AS later_s, later_s + 1e-9 AS until_s
    FROM replay_timeline
    WINDOW w AS (PARTITION BY replay_id ORDER BY frame_index)
    QUALIFY later_index > frame_index OR frame_index = 0
), spots AS (
    SELECT replay_id, frame_index, replay_key,
           arg_max(coalesce(player_x, 0), place)::DOUBLE AS x, arg_max(coalesce(player_y, 0), place)::DOUBLE AS y
    FROM window_entries
    GROUP BY ALL
    UNION
    SELECT replay_id, frame_index, 'ball', coalesce(ball_x, 0), coalesce(ball_y, 0) FROM window_entries
), placed AS (
    SELECT p.*, tick, least(1, greatest(0, (tick_s - time_s) / greatest(later_s - time_s, 0.0001))) AS share
    FROM ticks t ASOF JOIN pairs p ON p.replay_id = t.replay_id AND t.tick_s <= p.until_s
)
SELECT p.replay_id, tick, a.replay_key, frame_id,
       a.x + share * (coalesce(b.x, a.x) - a.x) AS x, a.y + share * (coalesce(b.y, a.y) - a.y) AS y
FROM placed p
JOIN spots a ON a.replay_id = p.replay_id AND a.frame_index = p.frame_index
LEFT JOIN spots b ON b.replay_id = p.replay_id AND b.frame_index = later_index AND b.replay_key = a.replay_key
