-- The window rows of the requests that pass their checks.
-- uses: window_entries, replay_request_checks
SELECT * FROM window_entries WHERE replay_id IN (SELECT replay_id FROM replay_request_checks WHERE status = 'ok')
