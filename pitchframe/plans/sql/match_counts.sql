-- What the curated table holds for each match.
-- uses: curate_denormalized
SELECT opta_match_id, count(*) AS row_count, count(DISTINCT (period, frame_id)) AS frame_count,
       count(*) FILTER (has_ball_possession) AS possession_rows, count(event_type) AS event_rows
FROM curate_denormalized
GROUP BY opta_match_id
