-- The holdout's rows, each predicted by the mean log price of its dosage form.
WITH labelled AS (SELECT * FROM prepare_training_table JOIN holdout_split USING (drug_id))
SELECT
  price,
  logprice,
  coalesce(
    (
      SELECT avg(logprice) FROM labelled AS train
      WHERE train.split_name = 'train' AND train.dosage_form IS NOT DISTINCT FROM test.dosage_form
    ),
    (SELECT avg(logprice) FROM labelled WHERE split_name = 'train')
  ) AS prediction
FROM labelled AS test
WHERE split_name = 'test'
