SELECT
  text_column,
  term,
  row_number() OVER (PARTITION BY text_column ORDER BY term) - 1 AS term_index,
  count(*) AS doc_freq,
  ln((1 + (SELECT count(*) FROM prepare_training_table)) / (1 + count(*))) + 1 AS idf
FROM (
  SELECT text_column, unnest(list_distinct(terms)) AS term
  FROM (
    SELECT * FROM prepare_training_table
    UNPIVOT (text_value FOR text_column IN (active_ingredient, pharmaceutical_companies))
  )
  JOIN folded_texts USING (text_value)
)
GROUP BY text_column, term
