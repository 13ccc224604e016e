SELECT
  'log_price' AS metric_scale,
  count(*) AS n_rows,
  avg(abs(logprice - prediction) / greatest(abs(logprice), pow(2, -52))) AS mape,
  avg(pow(logprice - prediction, 2)) AS mse,
  if(min(logprice) < max(logprice), 1 - mse / var_pop(logprice), (mse = 0)::DOUBLE) AS r2
FROM baseline_predictions
