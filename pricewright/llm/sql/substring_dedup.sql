WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT row_no, doc_id, len(words) AS n_words, unnest(words) AS word,
           unnest(range(len(words))) AS place
    FROM texts
),
windows AS (
    SELECT *, CASE WHEN place + 50 <= n_words THEN md5(string_agg(word, ' ') OVER fifty) END AS content
    FROM words
    WINDOW fifty AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT *, content IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY content) AS is_repeat
    FROM windows
),
kept_words AS (
    SELECT * FROM judged
    QUALIFY (bool_or(is_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING)) IS NOT TRUE
),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM kept_words
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
