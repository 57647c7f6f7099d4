-- Where each slice of the cluster key lies in the sorted table.
-- uses: curate_normalized
SELECT opta_match_id, period::INT AS period, team, frame_bucket, pitch_zone, ball_zone, count(*) AS row_count,
       min(frame_id) AS min_frame_id, max(frame_id) AS max_frame_id, min(n) AS first_position,
       min(n) // 250000 AS first_row_group, max(n) // 250000 AS last_row_group
FROM (
    SELECT *, row_number() OVER (ORDER BY opta_match_id, period, team, frame_bucket, pitch_zone, ball_zone) - 1 AS n
    FROM curate_normalized
)
GROUP BY ALL
