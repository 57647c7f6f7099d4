-- Per match, the first file of each format.
-- uses: source_files, validate_parquet_files
SELECT firsts.*, coalesce(v.is_valid, false) AS parquet_is_valid
FROM (
    SELECT opta_match_id,
           min(file_name) FILTER (ending = 'parquet') AS parquet_file,
           min(file_name) FILTER (ending = 'jsonl') AS jsonl_file,
           min(file_name) FILTER (ending = 'ndjson') AS ndjson_file
    FROM source_files
    GROUP BY opta_match_id
) firsts
LEFT JOIN validate_parquet_files v ON v.folder = 'tracking' AND v.file_name = parquet_file
