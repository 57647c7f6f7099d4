-- The one source to read for each match.
-- uses: source_candidates, source_files
SELECT c.opta_match_id,
       if(parquet_is_valid, parquet_file, coalesce(jsonl_file, ndjson_file)) AS source_file,
       CASE WHEN parquet_is_valid THEN 'reused_parquet'
            WHEN coalesce(jsonl_file, ndjson_file) IS NULL THEN 'unreadable'
            ELSE if(jsonl_file IS NULL, 'streamed_ndjson', 'streamed_jsonl')
                 || if(parquet_file IS NULL, '', '_invalid_parquet') END AS source_status,
       f.size_bytes AS source_bytes
FROM source_candidates c
JOIN source_files f ON f.file_name = coalesce(parquet_file, jsonl_file, ndjson_file)
