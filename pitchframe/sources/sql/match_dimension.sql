-- Pitch size, fixture and date of each match.
-- uses: chosen_documents
SELECT opta_match_id, file_name AS metadata_file,
       CASE WHEN trim(description) <> '' THEN trim(split_part(description, ':', 1)) END AS fixture,
       CASE WHEN regexp_full_match(written, '[0-9]+-[0-9]+-[0-9]+') THEN try(make_date(
           split_part(written, '-', 1)::INT, split_part(written, '-', 2)::INT, split_part(written, '-', 3)::INT
       )) END AS match_date,
       coalesce(try_cast(doc ->> 'pitchLength' AS DOUBLE), 105)::FLOAT AS pitch_length,
       coalesce(try_cast(doc ->> 'pitchWidth' AS DOUBLE), 68)::FLOAT AS pitch_width
FROM (
    SELECT *, doc ->> 'description' AS description,
           coalesce((doc ->> 'year') || '-' || (doc ->> 'month') || '-' || (doc ->> 'day'),
                    trim(regexp_extract(description, '(?s):(.*)', 1))) AS written
    FROM chosen_documents
)
