-- Each row of the older export as a frame of its own, with a marked empty entry for the other team.
SELECT opta_match_id, period, frame_id AS frameidx, game_clock::DOUBLE AS gameclock, NULL::BIGINT AS wallclock,
       NULL::BOOLEAN AS live, last_touch AS lasttouch, {xyz: [ball_x, ball_y]::DOUBLE[], speed: NULL::DOUBLE} AS ball,
       [if(team = 'home', entry, filler)] AS homeplayers, [if(team = 'away', entry, filler)] AS awayplayers,
       coalesce(sqrt((player_x::DOUBLE - ball_x) ** 2 + (player_y::DOUBLE - ball_y) ** 2), -1) AS line_no
FROM (
    SELECT *, {optaid: opta_id::VARCHAR, playerid: NULL::VARCHAR, number: player_number,
               xyz: [player_x, player_y]::DOUBLE[], speed: player_speed::DOUBLE} AS entry,
           struct_update(entry, playerid := 'filler') AS filler
    FROM legacy_rows
)
