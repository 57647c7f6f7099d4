-- Repeats, gaps, clock faults and missing objects per match and period.
-- uses: distinct_frames
SELECT opta_match_id, period, stored_rows, count(*) AS frames, count(*) FILTER (skipped > 0) AS gaps,
       coalesce(sum(skipped), 0)::BIGINT AS missing_frames, coalesce(max(skipped), 0) AS longest_gap,
       count(*) FILTER (gameclock <= clock_before) AS clock_faults,
       count(*) FILTER (ball.xyz[1] IS NULL OR ball.xyz[2] IS NULL) AS frames_without_ball,
       count(*) FILTER (len(homeplayers) IS DISTINCT FROM 11 OR len(awayplayers) IS DISTINCT FROM 11)
           AS odd_lineup_frames
FROM (
    SELECT *, frameidx::BIGINT - lag(frameidx) OVER w - 1 AS skipped, lag(gameclock) OVER w AS clock_before
    FROM distinct_frames
    WINDOW w AS (PARTITION BY opta_match_id, period ORDER BY frameidx)
)
JOIN (SELECT opta_match_id, period, count(*) AS stored_rows FROM tracking_frames GROUP BY ALL)
    USING (opta_match_id, period)
GROUP BY ALL
