SELECT
  table_name,
  drug_id,
  count(*) AS n_input_rows,
  count(*) FILTER (table_name = 'drugs_train' AND NOT has_price) AS n_bad_price,
  count(*) FILTER (
    (lower_description IN (SELECT lower_description FROM dedup_packaging)) IS NOT TRUE
  ) AS n_without_pack,
  coalesce(max(ingredient.n), 0) AS n_ingredient_rows,
  coalesce(max(prepared.n), 0) AS n_output_rows
FROM clean_drugs
LEFT JOIN (SELECT drug_id, count(*) AS n FROM ingredients GROUP BY ALL) AS ingredient USING (drug_id)
LEFT JOIN (
  SELECT 'drugs_train' AS table_name, drug_id, count(*) AS n FROM prepare_training_table GROUP BY ALL
  UNION ALL SELECT 'drugs_test', drug_id, count(*) FROM prepare_scoring_table GROUP BY ALL
) AS prepared USING (table_name, drug_id)
GROUP BY table_name, drug_id
