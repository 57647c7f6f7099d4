-- The players that each match's document lists; the last entry for an id wins.
-- uses: chosen_documents
SELECT opta_match_id, try_cast(trim(entry ->> 'optaId') AS BIGINT) AS opta_player_id, team,
       entry ->> 'name' AS player_name, entry ->> 'position' AS player_position
FROM (
    SELECT opta_match_id, team, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM (SELECT opta_match_id, 'home' AS team, doc -> '$.homePlayers[*]' AS entries FROM chosen_documents
          UNION ALL
          SELECT opta_match_id, 'away', doc -> '$.awayPlayers[*]' FROM chosen_documents)
)
WHERE regexp_full_match(trim(entry ->> 'optaId'), '[+-]?[0-9]+') AND opta_player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY opta_match_id, opta_player_id ORDER BY team, place DESC) = 1
