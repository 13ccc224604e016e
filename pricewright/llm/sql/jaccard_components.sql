WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
words AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER three AS shingle
    FROM words
    WINDOW three AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY place = 0 OR place + 3 <= n_words
),
sizes AS MATERIALIZED (
    SELECT row_no, doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (row_no)
    GROUP BY row_no, doc_id
),
shared AS (
    SELECT a.row_no AS one, b.row_no AS other, count(*) AS n_shared
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes AS a ON a.row_no = one JOIN sizes AS b ON b.row_no = other
    WHERE 100 * n_shared >= 90 * (a.n_shingles + b.n_shingles - n_shared)
),
reached(origin, target) AS (
    SELECT row_no, row_no FROM sizes
    UNION
    SELECT origin, other FROM reached JOIN links ON one = target
)
SELECT own.doc_id, own.n_shingles, min(member.doc_id) AS component_id, count(*) AS component_size
FROM reached JOIN sizes AS own ON own.row_no = origin JOIN sizes AS member ON member.row_no = target
GROUP BY origin, own.doc_id, own.n_shingles
