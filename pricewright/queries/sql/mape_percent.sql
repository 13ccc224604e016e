SELECT
  'log_price' AS metric_scale,
  count(*) AS n_rows,
  count(*) FILTER (logprice = 0) AS n_zero,
  100 * avg(abs((logprice - prediction) / logprice)) AS mape_percent
FROM baseline_predictions
UNION ALL
SELECT 'price', count(*), count(*) FILTER (price = 0), 100 * avg(abs((price - exp(prediction)) / price))
FROM baseline_predictions
