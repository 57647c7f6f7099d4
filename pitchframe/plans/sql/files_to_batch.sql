-- The whole per-match files of every export folder.
-- uses: validate_parquet_files
SELECT folder, split_part(file_name, '_', 1)::BIGINT AS opta_match_id, file_name, size_bytes
FROM storage_files JOIN validate_parquet_files USING (folder, file_name)
WHERE folder <> 'tracking' AND is_valid AND regexp_full_match(file_name, '[0-9]{1,18}_processed\.parquet')
