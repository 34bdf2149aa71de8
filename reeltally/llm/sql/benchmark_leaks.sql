WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\pL\pN]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, item_id,
           unnest(list_transform(range(len(words) - 4),
                                 lambda n: array_to_string(words[n + 1:n + 5], ' '))) AS shingle
    FROM worded
), items AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS size
    FROM shingles
    WHERE item_id IS NOT NULL
)
SELECT doc_id, items.item_id, count(*) / size AS containment
FROM shingles JOIN items USING (shingle)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, items.item_id, size
HAVING containment >= 0.5
