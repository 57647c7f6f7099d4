-- The frames of each match's most preferred JSON-lines file.
-- uses: convert_feed_to_parquet
SELECT *
FROM convert_feed_to_parquet
WHERE file_name IN (
    SELECT first(file_name ORDER BY ends_with(file_name, '.ndjson'), file_name)
    FROM feed_lines
    WHERE regexp_full_match(file_name, 'g?[0-9]{1,18}\.(jsonl|ndjson)')
    GROUP BY regexp_extract(file_name, '[0-9]+')::BIGINT
)
