-- The least-squares line of each task's duration on millions of rows.
SELECT task, count(*) AS samples,
       CASE WHEN count(DISTINCT "rows") > 1 THEN covar_pop(x, y) / var_pop(x) END AS seconds_per_million_rows,
       avg(y) - seconds_per_million_rows * avg(x) AS base_seconds,
       CASE WHEN count(DISTINCT "rows") > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) ** 2 END AS r_squared
FROM (SELECT DISTINCT *, "rows" / 1e6 AS x, duration_seconds AS y FROM performance_logs WHERE "rows" IS NOT NULL)
GROUP BY task
