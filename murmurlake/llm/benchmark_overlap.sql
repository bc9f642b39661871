WITH texts AS (
    SELECT side, id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT 'document' AS side, doc_id AS id, text FROM documents
        UNION ALL
        SELECT 'item', item_id, text FROM benchmark
    )
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, n,
           unnest(range(1, len(words) - n + 2)) AS start,
           unnest([array_to_string(words[i:i + n - 1], ' ')
                   FOR i IN range(1, len(words) - n + 2)]) AS content
    FROM texts JOIN lengths ON side = 'document' OR n = least(len(words), 10)
), covered AS (
    SELECT document.id, item.id::VARCHAR AS item_id,
           unnest(range(document.start, document.start + document.n)) AS place
    FROM windows AS document JOIN windows AS item USING (content)
    WHERE document.side = 'document' AND item.side = 'item'
), hits AS (
    SELECT id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id)) AS items
    FROM covered
    GROUP BY id
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(places, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       places IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE side = 'document'
