-- The batch compactions, ranked by duration.
SELECT run_id, batch_index, duration_seconds,
       list_filter(string_split(coalesce(match_ids_csv, ''), ','),
                   lambda item: regexp_full_match(item, '[0-9]{1,18}'))::BIGINT[] AS match_ids,
       "rows" / nullif(duration_seconds, 0) AS rows_per_second,
       rank() OVER (ORDER BY duration_seconds DESC) AS cost_rank
FROM (SELECT DISTINCT * FROM performance_logs WHERE task = 'compact_batch')
