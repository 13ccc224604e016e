SELECT
  term,
  row_number() OVER (ORDER BY term) - 1 AS term_index,
  doc_freq,
  n_occurrences,
  ln((1 + (SELECT count(*) FROM prepare_training_table)) / (1 + doc_freq)) + 1 AS idf
FROM (
  SELECT term, count(DISTINCT row_no) AS doc_freq, count(*) AS n_occurrences
  FROM (
    SELECT row_no, unnest(terms) AS term
    FROM (SELECT row_number() OVER () AS row_no, lower_description FROM prepare_training_table)
    JOIN folded_texts ON text_value = lower_description
  )
  GROUP BY term
  HAVING doc_freq >= 2
  ORDER BY n_occurrences DESC, term
  LIMIT 2000
)
