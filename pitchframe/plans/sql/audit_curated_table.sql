-- How many rows and frames of each match fail each test of the curated table.
-- uses: curate_denormalized, match_dimension, player_dimension
SELECT opta_match_id, test_name, count(*) AS checked_rows, count(*) FILTER (fails) AS failed_rows,
       count(DISTINCT (period, frame_id)) FILTER (fails) AS failed_frames
FROM (
    SELECT c.opta_match_id, period, frame_id,
           identity IS NULL AS unidentified_player,
           count(identity) OVER (PARTITION BY c.opta_match_id, period, c.team, frame_id, identity) > 1
               AS repeated_grain,
           m.opta_match_id IS NULL AS missing_metadata,
           c.opta_player_id IS NOT NULL AND p.opta_player_id IS NULL AS unlisted_player,
           p.team <> c.team AS wrong_team,
           last_touch NOT IN ('home', 'away') AS bad_last_touch,
           abs(player_x) > c.pitch_length / 2 OR abs(player_y) > c.pitch_width / 2 AS off_pitch
    FROM (
        SELECT *, coalesce(player_id, opta_player_id::VARCHAR, player_number::VARCHAR) AS identity
        FROM curate_denormalized
    ) c
    LEFT JOIN match_dimension m ON m.opta_match_id = c.opta_match_id
    LEFT JOIN player_dimension p ON p.opta_match_id = c.opta_match_id AND p.opta_player_id = c.opta_player_id
)
UNPIVOT INCLUDE NULLS (fails FOR test_name IN (
    unidentified_player, repeated_grain, missing_metadata, unlisted_player, wrong_team, bad_last_touch, off_pitch
))
GROUP BY ALL
