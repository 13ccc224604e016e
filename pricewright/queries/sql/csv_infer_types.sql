WITH cells AS (
  SELECT 'drugs_train' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM drugs_train)
  UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'drugs_test' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM drugs_test)
  UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'packaging' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM packaging)
  UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'ingredients' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM ingredients)
  UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(*)))
),
present AS (
  SELECT
    table_name,
    column_name,
    if(field IN (
      '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#NA',
      '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ), NULL, field) AS field
  FROM cells
)
SELECT
  table_name,
  column_name,
  CASE
    WHEN count(field) = 0 THEN 'empty'
    WHEN bool_and(regexp_full_match(field, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)'))
      THEN 'number'
    ELSE 'text'
  END AS inferred_type,
  count(*) AS n_rows,
  count(*) - count(field) AS n_missing
FROM present
GROUP BY table_name, column_name
