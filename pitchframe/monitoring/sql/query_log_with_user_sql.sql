-- The cost of resolving each kind of source.
SELECT source_status, count(*) AS resolutions, count(DISTINCT opta_match_id) AS matches,
       sum(duration_seconds::DECIMAL(18, 4))::DOUBLE AS total_seconds, max(duration_seconds) AS max_seconds
FROM performance_logs
WHERE task = 'resolve_tracking_source'
GROUP BY source_status
