-- The records of each match, ranked by duration.
SELECT opta_match_id, rank() OVER (PARTITION BY opta_match_id ORDER BY duration_seconds DESC) AS slow_rank,
       run_id, task, duration_seconds, "rows" AS row_count, source_status, file_path
FROM performance_logs
WHERE opta_match_id IS NOT NULL
