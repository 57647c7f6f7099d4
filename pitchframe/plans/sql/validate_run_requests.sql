-- The first fault of each run request.
-- uses: normalize_match_refs, discover_matches
SELECT request_id,
       CASE WHEN output_model NOT IN ('normalized', 'denormalized') THEN 'bad_model'
            WHEN len(teams) = 0
              OR len(list_filter(teams, lambda t: t IN ('home', 'away'))) < len(teams) THEN 'bad_teams'
            WHEN invalid > 0 THEN 'bad_reference'
            WHEN len(match_refs) = 0 THEN 'no_matches'
            WHEN missing > 0 THEN 'missing_source' ELSE 'ok' END AS status,
       coalesce(matches, 0) AS match_count, coalesce(missing, 0) AS missing_count
FROM run_requests
LEFT JOIN (
    SELECT request_id, count(*) - count(opta_match_id) AS invalid, count(opta_match_id) AS matches,
           count(opta_match_id) - count(file_names) AS missing
    FROM normalize_match_refs LEFT JOIN discover_matches USING (opta_match_id)
    GROUP BY request_id
) USING (request_id)
