SELECT
  column_name,
  category,
  count(*) AS n_rows,
  count(DISTINCT drug_id) AS n_drugs,
  count(*) / (SELECT count(*) FROM prepare_scoring_table) AS row_share
FROM scoring_categories
ANTI JOIN category_dictionary USING (column_name, category)
WHERE category IS NOT NULL
GROUP BY column_name, category
