-- The phase that took each run the longest.
SELECT run_id,
       coalesce(sum(spent) FILTER (phase = 'source'), 0)::DOUBLE AS source_seconds,
       coalesce(sum(spent) FILTER (phase = 'transform'), 0)::DOUBLE AS transform_seconds,
       coalesce(sum(spent) FILTER (phase = 'save'), 0)::DOUBLE AS save_seconds,
       CASE WHEN source_seconds >= greatest(transform_seconds, save_seconds) THEN 'source'
            WHEN transform_seconds >= save_seconds THEN 'transform' ELSE 'save' END AS bottleneck
FROM (
    SELECT DISTINCT *, duration_seconds::DECIMAL(18, 4) AS spent,
           CASE WHEN task IN ('discover_match_files', 'build_compaction_batches', 'resolve_tracking_source',
                              'load_match_metadata') THEN 'source'
                WHEN task IN ('save', 'save_lazy_match', 'compact_batch') THEN 'save'
                WHEN NOT ends_with(task, '_total') THEN 'transform' END AS phase
    FROM performance_logs
)
GROUP BY run_id
