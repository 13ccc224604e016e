WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words,
           len(words) AS n_words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
words AS (
    SELECT * EXCLUDE (words), unnest(words) AS word, unnest(range(n_words)) AS place FROM texts
),
runs AS (
    SELECT *, list(word) OVER ten AS next_words
    FROM words
    WINDOW ten AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
widths AS (
    SELECT DISTINCT least(n_words, 10) AS width FROM texts WHERE is_item AND n_words > 0
),
windows AS (
    SELECT row_no, is_item, id, place, width, array_to_string(next_words[:width], ' ') AS content
    FROM runs JOIN widths ON place + width <= n_words
    WHERE NOT is_item OR width = least(n_words, 10)
),
hits AS (
    SELECT doc.row_no, item.id::VARCHAR AS item_id,
           unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM windows AS doc JOIN windows AS item USING (content)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
GROUP BY row_no, id, n_words
