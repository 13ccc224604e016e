SELECT
  text_column,
  term,
  count(*) AS n_rows,
  count(DISTINCT drug_id) AS n_drugs,
  count(*) FILTER (n_known = 0) AS n_blind_rows
FROM (SELECT *, count(idf) OVER (PARTITION BY text_no) AS n_known FROM scoring_terms)
WHERE idf IS NULL
GROUP BY text_column, term
