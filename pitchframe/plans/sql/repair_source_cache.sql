-- How each match gets a readable Parquet source.
-- uses: source_candidates, convert_feed_to_parquet
SELECT opta_match_id,
       CASE WHEN parquet_is_valid THEN 'reused' WHEN jsonl_file IS NULL THEN 'failed'
            WHEN parquet_file IS NULL THEN 'converted' ELSE 'rebuilt' END AS action,
       if(parquet_is_valid, parquet_file, jsonl_file) AS from_file,
       CASE WHEN parquet_is_valid
            THEN (SELECT count(*) FROM tracking_frames t WHERE t.opta_match_id = c.opta_match_id)
            WHEN jsonl_file IS NOT NULL
            THEN (SELECT count(*) FROM convert_feed_to_parquet WHERE file_name = jsonl_file) END AS frame_rows
FROM source_candidates c
