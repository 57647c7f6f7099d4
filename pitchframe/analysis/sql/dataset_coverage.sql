-- The size and match range of the curated data.
-- uses: player_entries
SELECT count(*) AS row_count, min(opta_match_id) AS min_match, max(opta_match_id) AS max_match FROM player_entries
