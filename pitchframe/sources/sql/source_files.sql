-- The files of the tracking folder that are named as sources.
SELECT *, regexp_extract(file_name, '[0-9]+')::BIGINT AS opta_match_id, split_part(file_name, '.', 2) AS ending
FROM storage_files
WHERE folder = 'tracking' AND regexp_full_match(file_name, 'g?[0-9]{1,18}\.(parquet|jsonl|ndjson)')
