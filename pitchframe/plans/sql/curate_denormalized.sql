-- The analyst's fact table.
-- uses: curated_entries
SELECT * EXCLUDE (slot) FROM curated_entries
