-- Every Parquet file, with what is wrong with it.
SELECT folder, file_name, problem IS NULL AS is_valid, problem, size_bytes / 1e6 AS size_mb
FROM (
    SELECT *, CASE WHEN size_bytes < 12 THEN 'too_small'
                   WHEN head_bytes IS DISTINCT FROM 'PAR1'::BLOB THEN 'bad_header'
                   WHEN tail_bytes IS DISTINCT FROM 'PAR1'::BLOB THEN 'bad_footer' END AS problem
    FROM storage_files
    WHERE ends_with(file_name, '.parquet')
)
