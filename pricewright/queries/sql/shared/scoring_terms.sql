-- Each distinct term of each text of each scoring row. `idf` is null for an unknown term.
SELECT text_no, drug_id, text_column, term, count(*) AS term_count, idf
FROM (
  SELECT text_no, drug_id, text_column, unnest(terms) AS term
  FROM (
    SELECT row_number() OVER () AS text_no, * FROM prepare_scoring_table
    UNPIVOT (text_value FOR text_column IN (active_ingredient, pharmaceutical_companies))
  )
  JOIN folded_texts USING (text_value)
)
LEFT JOIN tfidf_fit USING (text_column, term)
GROUP BY ALL
