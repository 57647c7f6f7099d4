-- Every feed line, with the reason why it is bad, if it is.
WITH documents AS (
    SELECT *, CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text END::JSON AS doc FROM feed_lines
), kinds AS (
    SELECT *,
           [json_type(doc, '$.period'), json_type(doc, '$.frameIdx')] AS keys,
           keys || [json_type(doc, '$.wallClock')]
                || json_type(doc, '$.homePlayers[*].number') || json_type(doc, '$.awayPlayers[*].number') AS integers,
           [json_type(doc, '$.gameClock'), json_type(doc, '$.ball.speed')] || json_type(doc, '$.ball.xyz[*]')
                || json_type(doc, '$.homePlayers[*].xyz[*]') || json_type(doc, '$.awayPlayers[*].xyz[*]')
                || json_type(doc, '$.homePlayers[*].speed') || json_type(doc, '$.awayPlayers[*].speed') AS numbers,
           [json_type(doc, '$.lastTouch')]
                || json_type(doc, '$.homePlayers[*].playerId') || json_type(doc, '$.awayPlayers[*].playerId') AS texts,
           json_type(doc, '$.homePlayers[*].optaId') || json_type(doc, '$.awayPlayers[*].optaId') AS ids,
           [json_type(doc, '$.ball')]
                || json_type(doc, '$.homePlayers[*]') || json_type(doc, '$.awayPlayers[*]') AS objects,
           [json_type(doc, '$.ball.xyz'), json_type(doc, '$.homePlayers'), json_type(doc, '$.awayPlayers')]
                || json_type(doc, '$.homePlayers[*].xyz') || json_type(doc, '$.awayPlayers[*].xyz') AS lists
    FROM documents
)
SELECT file_name, line_no, line_text, doc,
       CASE WHEN regexp_full_match(line_text, '\s*') THEN 'blank'
            WHEN doc IS NULL THEN 'not_an_object'
            WHEN len(list_filter(keys, lambda kind: kind <> 'NULL')) < 2 THEN 'missing_key'
            WHEN NOT (list_has_all(['NULL', 'BIGINT', 'UBIGINT'], integers)
                  AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], numbers)
                  AND list_has_all(['NULL', 'VARCHAR'], texts)
                  AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'VARCHAR'], ids)
                  AND list_has_all(['NULL', 'BOOLEAN'], [json_type(doc, '$.live')])
                  AND list_has_all(['NULL', 'OBJECT'], objects)
                  AND list_has_all(['NULL', 'ARRAY'], lists)
                  AND try_cast(doc ->> 'frameIdx' AS INT) IS NOT NULL) THEN 'wrong_type' END AS reason
FROM kinds
