-- The frames of the good feed lines.
-- uses: checked_lines
SELECT file_name, line_no,
       nullif(regexp_extract(file_name, '^g?([0-9]{1,18})\.(jsonl|ndjson)$', 1), '')::BIGINT AS opta_match_id,
       (doc ->> 'period')::INT AS period, (doc ->> 'frameIdx')::INT AS frameidx,
       (doc ->> 'gameClock')::DOUBLE AS gameclock, (doc ->> 'wallClock')::BIGINT AS wallclock,
       (doc ->> 'live')::BOOLEAN AS live, doc ->> 'lastTouch' AS lasttouch,
       from_json(doc -> 'ball', '{"xyz": ["DOUBLE"], "speed": "DOUBLE"}') AS ball,
       lists[1] AS homeplayers, lists[2] AS awayplayers
FROM (
    SELECT *, list_transform([doc -> 'homePlayers', doc -> 'awayPlayers'], lambda players: list_transform(
        from_json(players, '[{"optaId": "VARCHAR", "playerId": "VARCHAR", "number": "INT",
                              "xyz": ["DOUBLE"], "speed": "DOUBLE"}]'),
        lambda p: CASE WHEN p IS NOT NULL THEN
            {optaid: p.optaId, playerid: p.playerId, number: p.number, xyz: p.xyz, speed: p.speed} END
    )) AS lists
    FROM checked_lines
    WHERE reason IS NULL
)
