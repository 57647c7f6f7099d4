-- The matches that have a source file.
-- uses: source_files
SELECT opta_match_id, list(file_name ORDER BY file_name) AS file_names,
       row_number() OVER (ORDER BY opta_match_id) AS run_order
FROM source_files
GROUP BY opta_match_id
