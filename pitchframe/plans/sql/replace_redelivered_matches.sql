-- The curated table after the JSON-lines files were loaded as a new delivery.
-- uses: match_counts, feed_match_counts
SELECT opta_match_id,
       CASE WHEN delivered.row_count IS NULL THEN 'kept' WHEN earlier.row_count IS NULL THEN 'added'
            ELSE 'replaced' END AS action,
       coalesce(earlier.row_count, 0) AS rows_before,
       coalesce(delivered.row_count, earlier.row_count) AS rows_after,
       coalesce(delivered.frame_count, earlier.frame_count) AS frames_after,
       coalesce(delivered.possession_rows, earlier.possession_rows) AS possession_rows_after
FROM match_counts earlier FULL JOIN feed_match_counts delivered USING (opta_match_id)
