-- The discovered matches in batches, by the size of their sources.
-- uses: plan_compaction_batches
-- given: files_to_batch = sources_to_batch
SELECT batch_index, match_count, matches, total_bytes FROM plan_compaction_batches
