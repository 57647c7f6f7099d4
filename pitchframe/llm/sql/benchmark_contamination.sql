WITH texts AS (SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents),
split AS (SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts),
shingles AS (
    SELECT DISTINCT is_item, id, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS shingle
    FROM split),
items AS (SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item),
contained AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item GROUP BY id, item_id, size HAVING 5 * count(*) >= 4 * size)
SELECT doc_id, count(item_id) > 0 AS contaminated,
       coalesce(list(item_id ORDER BY item_id) FILTER (item_id IS NOT NULL), []) AS item_ids,
       coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN contained USING (doc_id) GROUP BY doc_id
