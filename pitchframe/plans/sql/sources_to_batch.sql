-- The source of every match, as one folder of files.
-- uses: resolve_match_sources
SELECT '' AS folder, opta_match_id, '' AS file_name, source_bytes AS size_bytes FROM resolve_match_sources
