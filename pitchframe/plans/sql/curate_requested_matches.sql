-- The lean rows of the matches and teams that valid requests ask for.
-- uses: curate_normalized, validate_run_requests, normalize_match_refs
SELECT *
FROM curate_normalized
SEMI JOIN (
    SELECT opta_match_id, unnest(coalesce(teams, ['home', 'away'])) AS team
    FROM run_requests JOIN validate_run_requests USING (request_id) JOIN normalize_match_refs USING (request_id)
    WHERE status = 'ok'
) USING (opta_match_id, team)
