SELECT
  feature_name,
  count(amount) AS n_present,
  count(*) - count(amount) AS n_missing,
  coalesce(avg(amount), 0) AS mean_value
FROM training_numbers
GROUP BY feature_name
