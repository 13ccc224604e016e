SELECT
  column_name,
  category,
  (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
  sum(n)::BIGINT AS n_rows
FROM (
  SELECT column_name, category, 1 AS n FROM training_categories WHERE category IS NOT NULL
  UNION ALL SELECT DISTINCT column_name, '<unknown>', 0 FROM training_categories
)
GROUP BY column_name, category
