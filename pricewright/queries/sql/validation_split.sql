SELECT
  drug_id,
  CASE
    WHEN place <= n_test THEN 'test'
    WHEN place <= n_test + ceil((n - n_test) / 5) THEN 'validation'
    ELSE 'train'
  END AS split_name,
  n_rows
FROM (
  SELECT
    drug_id,
    count(*) AS n_rows,
    row_number() OVER (ORDER BY md5('120:' || drug_id), drug_id) AS place,
    count(*) OVER () AS n,
    ceil(n / 5) AS n_test
  FROM prepare_training_table
  GROUP BY drug_id
)
