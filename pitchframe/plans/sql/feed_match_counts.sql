-- What the JSON-lines files give for each match.
-- uses: match_counts
-- given: source_frames = preferred_feed_frames
SELECT * FROM match_counts
