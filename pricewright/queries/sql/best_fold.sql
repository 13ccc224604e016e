WITH folded AS (SELECT * FROM prepare_training_table JOIN kfold_assign USING (drug_id)),
predicted AS (
  SELECT
    repeat_no,
    fold,
    logprice,
    coalesce(
      (
        SELECT avg(logprice) FROM folded AS fit
        WHERE fit.repeat_no = held.repeat_no AND fit.fold != held.fold
          AND fit.dosage_form IS NOT DISTINCT FROM held.dosage_form
      ),
      (SELECT avg(logprice) FROM folded AS fit WHERE fit.repeat_no = held.repeat_no AND fit.fold != held.fold)
    ) AS prediction
  FROM folded AS held
)
SELECT
  repeat_no,
  fold,
  (sum(count(*)) OVER (PARTITION BY repeat_no) - count(*))::BIGINT AS n_fit_rows,
  count(*) AS n_validation_rows,
  avg(abs(logprice - prediction) / greatest(abs(logprice), pow(2, -52))) AS mape,
  mape IS NOT NULL AND row_number() OVER (ORDER BY mape NULLS LAST, repeat_no, fold) = 1 AS is_best
FROM predicted
GROUP BY repeat_no, fold
