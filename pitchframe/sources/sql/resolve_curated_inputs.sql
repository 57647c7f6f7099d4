-- The files to scan in each export folder.
-- uses: validate_parquet_files
SELECT folder, file_name, coalesce(['compacted', 'processed', 'other'][preference], 'none') AS kind, is_valid
FROM (SELECT DISTINCT folder FROM storage_files WHERE folder <> 'tracking')
LEFT JOIN (
    SELECT *, CASE WHEN starts_with(file_name, 'tracking_compacted') THEN 1
                   WHEN ends_with(file_name, '_processed.parquet') THEN 2 ELSE 3 END AS preference
    FROM validate_parquet_files
    QUALIFY preference = min(preference) OVER (PARTITION BY folder)
) USING (folder)
