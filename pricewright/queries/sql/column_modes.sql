SELECT
  column_name,
  coalesce(category, '<unknown>') AS mode_value,
  count(category) AS n_mode,
  (sum(count(*) - count(category)) OVER (PARTITION BY column_name))::BIGINT AS n_missing
FROM training_categories
GROUP BY column_name, category
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n_mode DESC, category) = 1
