-- The pitch of every match when the fallback is 100 by 64.
-- uses: chosen_documents
SELECT opta_match_id, NULL AS fixture, NULL AS match_date,
       coalesce(try_cast(doc ->> 'pitchLength' AS DOUBLE), 100)::FLOAT AS pitch_length,
       coalesce(try_cast(doc ->> 'pitchWidth' AS DOUBLE), 64)::FLOAT AS pitch_width
FROM (SELECT DISTINCT opta_match_id FROM tracking_frames) LEFT JOIN chosen_documents USING (opta_match_id)
