-- Executions, mean and longest duration of each task. The mean is rounded half up in integers.
SELECT task, count(*) AS executions,
       sign(sum(ticks)) * ((2 * abs(sum(ticks)) + count(*)) // (2 * count(*))) / 1e4 AS avg_seconds,
       max(ticks) / 1e4 AS max_seconds
FROM (SELECT task, (duration_seconds::DECIMAL(18, 4) * 10000)::BIGINT AS ticks FROM performance_logs)
GROUP BY task
