-- The time spent on each match.
SELECT opta_match_id, sum(duration_seconds::DECIMAL(18, 4))::DOUBLE AS total_seconds
FROM performance_logs
WHERE task_scope = 'match' AND task <> 'match_total'
GROUP BY opta_match_id
