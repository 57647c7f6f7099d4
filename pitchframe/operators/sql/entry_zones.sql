-- The zones of player and ball for each player row.
-- uses: player_entries, match_dimension
SELECT track, pos, max(label) FILTER (is_player) AS pitch_zone, max(label) FILTER (NOT is_player) AS ball_zone
FROM (
    SELECT track, pos, is_player,
           coalesce(pitch_length, 105::FLOAT) / 2::FLOAT AS half,
           coalesce(pitch_width, 68::FLOAT) AS width,
           CASE WHEN x >= half - 16.5::FLOAT THEN 'att_box'
                WHEN x >= half - 35::FLOAT THEN 'att_wide'
                WHEN x >= 35::FLOAT - half THEN 'mid_wide'
                WHEN x <= 16.5::FLOAT - half THEN 'def_box' ELSE 'def_wide' END AS band,
           if(band LIKE '%box', width / 2::FLOAT - 13.84::DOUBLE::FLOAT, width / 6::FLOAT) AS edge,
           CASE WHEN x IS NULL OR y IS NULL THEN 'def_center'
                WHEN y < -edge THEN band || if(team = 'home', '_left', '_right')
                WHEN y > edge THEN band || if(team = 'home', '_right', '_left')
                WHEN band = 'att_wide' THEN 'att_halfspace_center'
                ELSE replace(band, '_wide', '') || '_center' END AS sided,
           CASE WHEN team = 'home' OR sided LIKE 'mid%' THEN sided
                ELSE if(sided LIKE 'att%', 'def', 'att') || sided[4:] END AS label
    FROM (SELECT opta_match_id, team, track, pos, true AS is_player, player_x AS x, player_y AS y FROM player_entries
          UNION ALL
          SELECT opta_match_id, team, track, pos, false, ball_x, ball_y FROM player_entries)
    LEFT JOIN match_dimension USING (opta_match_id)
)
GROUP BY track, pos
