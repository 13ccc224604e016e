SELECT
  drug_id,
  text_column,
  term,
  term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY text_no)) AS weight
FROM scoring_terms
WHERE idf IS NOT NULL
