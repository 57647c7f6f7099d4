-- The batches of each folder, filled one file at a time.
-- uses: files_to_batch
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY folder ORDER BY opta_match_id, file_name) AS n FROM files_to_batch
), walk AS (
    SELECT folder, n, opta_match_id, size_bytes AS fill, 1 AS batch_index FROM numbered WHERE n = 1
    UNION ALL
    SELECT f.folder, f.n, f.opta_match_id,
           if(fill + f.size_bytes > 300000000, f.size_bytes, fill + f.size_bytes),
           batch_index + (fill + f.size_bytes > 300000000)::INT
    FROM walk JOIN numbered f ON f.folder = walk.folder AND f.n = walk.n + 1
)
SELECT folder, batch_index, count(*) AS match_count, string_agg(opta_match_id, ',' ORDER BY n) AS matches,
       max(fill) AS total_bytes,
       if(batch_index = 1 AND count(*) = 1, 'tracking_compacted.parquet',
          printf('tracking_compacted_batch_%03d.parquet', batch_index)) AS output_name
FROM walk
GROUP BY folder, batch_index
