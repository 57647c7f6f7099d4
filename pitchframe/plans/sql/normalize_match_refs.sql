-- The distinct matches and the invalid entries of each run request.
SELECT *, CASE WHEN opta_match_id IS NOT NULL
               THEN count(opta_match_id) OVER (PARTITION BY request_id ORDER BY ref_position) END::INT AS run_order
FROM (
    SELECT request_id, ref_position, match_ref,
           CASE WHEN regexp_full_match(digits, '[0-9]{1,18}') THEN digits::BIGINT END AS opta_match_id
    FROM (
        SELECT *, regexp_replace(regexp_replace(string_split(trim(match_ref, ' '), '/')[-1],
                                                '\.(jsonl|ndjson|parquet|json)$', ''), '^g', '') AS digits
        FROM (SELECT request_id, unnest(match_refs) AS match_ref,
                     generate_subscripts(match_refs, 1)::INT - 1 AS ref_position FROM run_requests)
    )
    QUALIFY opta_match_id IS NULL
         OR row_number() OVER (PARTITION BY request_id, opta_match_id ORDER BY ref_position) = 1
)
