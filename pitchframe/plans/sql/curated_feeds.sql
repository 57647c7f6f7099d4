-- The analyst's fact table, from the lines of each match's preferred feed.
-- uses: curate_denormalized
-- given: source_frames = preferred_feed_frames
SELECT * FROM curate_denormalized
