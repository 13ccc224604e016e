SELECT
  lower_description,
  count(*) FILTER (table_name = 'drugs_train') AS n_train_rows,
  count(*) FILTER (table_name = 'drugs_test') AS n_test_rows,
  folded_match
FROM clean_drugs
ANTI JOIN dedup_packaging USING (lower_description)
JOIN folded_texts ON text_value = lower_description
LEFT JOIN (
  SELECT folded, min(lower_description) AS folded_match
  FROM dedup_packaging
  JOIN folded_texts ON text_value = lower_description
  GROUP BY folded
) USING (folded)
GROUP BY lower_description, folded_match
