SELECT
  repeat_no,
  drug_id,
  (ntile(5) OVER (
    PARTITION BY repeat_no ORDER BY md5(concat(42 + repeat_no, ':', drug_id)), drug_id
  ) - 1)::INT AS fold,
  n_rows
FROM (SELECT unnest([0, 1]) AS repeat_no, * FROM holdout_split WHERE split_name = 'train')
