-- The log with each record's rank in the default order.
SELECT rank() OVER (ORDER BY logged_at_utc, coalesce(opta_match_id, -1), task) AS log_rank,
       logged_at_utc, run_id, run_mode, opta_match_id, task_scope, task, duration_seconds, duration_text, "rows",
       status, source_status, file_path, source_file_path, output_file_path, batch_index, match_count,
       match_ids_csv, teams, save
FROM performance_logs
