-- The runs that never logged their end.
SELECT run_id, last_logged_at, last_task, len(finished) AS finished_matches,
       list_sort(list_filter(seen, lambda id: NOT list_contains(finished, id))) AS open_matches
FROM (
    SELECT run_id, max(logged_at_utc) AS last_logged_at, last(task ORDER BY logged_at_utc, task) AS last_task,
           list_distinct(list(opta_match_id)) AS seen,
           list_distinct(list(if(task = 'match_total', opta_match_id, NULL))) AS finished
    FROM performance_logs
    GROUP BY run_id
    HAVING NOT bool_or(task = 'multi_match_total' OR (task = 'match_total' AND run_mode = 'single_match'))
)
