-- The older export with metadata and all helpers.
-- uses: curate_denormalized
-- given: source_frames = legacy_frames
SELECT * FROM curate_denormalized WHERE player_id IS NULL
