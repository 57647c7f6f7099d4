-- The one metadata document of each match. A damaged one counts as empty.
SELECT regexp_extract(file_name, '[0-9]+')::BIGINT AS opta_match_id, file_name,
       CASE WHEN try(json_type(json_text)) = 'OBJECT' THEN json_text ELSE '{}' END::JSON AS doc
FROM match_documents
WHERE regexp_full_match(file_name, 'g?[0-9]{1,18}(_SecondSpectrum_Metadata|_Metadata)?\.json')
QUALIFY row_number() OVER (
    PARTITION BY opta_match_id
    ORDER BY contains(file_name, '_'), NOT contains(file_name, 'Second'), starts_with(file_name, 'g'), file_name
) = 1
