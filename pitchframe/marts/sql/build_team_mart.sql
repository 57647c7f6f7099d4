-- Both teams of every match, with their clubs' possession, running and passing.
-- uses: match_dimension, unique_player_frames, sprint_efforts, pass_network
SELECT opta_match_id, team, club, opponent, match_date,
       CASE WHEN club IS NOT NULL THEN row_number() OVER history END AS match_no,
       possession_frames, possession_share,
       CASE WHEN club IS NOT NULL THEN avg(possession_share) OVER history END AS possession_share_so_far,
       coalesce(distance_m, 0) AS distance_m, coalesce(sprints, 0) AS sprints, coalesce(passes, 0)::BIGINT AS passes
FROM (
    SELECT *, string_split(fixture, ' - ') AS parts,
           len(parts) = 2 AND trim(parts[1], ' ') <> '' AND trim(parts[2], ' ') <> '' AS is_named,
           CASE WHEN is_named THEN trim(parts[if(team = 'home', 1, 2)], ' ') END AS club,
           CASE WHEN is_named THEN trim(parts[if(team = 'home', 2, 1)], ' ') END AS opponent,
           possession_frames / nullif(sum(possession_frames) OVER (PARTITION BY opta_match_id), 0) AS possession_share
    FROM (
        SELECT opta_match_id, team,
               count(DISTINCT (period, frameidx)) FILTER (live AND lasttouch = team) AS possession_frames
        FROM (SELECT *, unnest(['home', 'away']) AS team FROM tracking_frames)
        GROUP BY ALL
    )
    LEFT JOIN match_dimension USING (opta_match_id)
)
LEFT JOIN (
    SELECT opta_match_id, team, sum(player_speed / 25) AS distance_m FROM unique_player_frames GROUP BY ALL
) USING (opta_match_id, team)
LEFT JOIN (SELECT opta_match_id, team, count(*) AS sprints FROM sprint_efforts GROUP BY ALL) USING (opta_match_id, team)
LEFT JOIN (SELECT opta_match_id, team, sum(passes) AS passes FROM pass_network GROUP BY ALL) USING (opta_match_id, team)
WINDOW history AS (PARTITION BY club ORDER BY match_date NULLS FIRST, opta_match_id, team)
