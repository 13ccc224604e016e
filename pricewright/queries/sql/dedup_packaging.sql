SELECT *, count(*) AS n_copies
FROM (
  SELECT
    normalized AS lower_description,
    -- NaN is matched as text: DuckDB's numeric tests can miss it in a Parquet column.
    nullif(COLUMNS('^(?:label|count)_.*')::VARCHAR, 'nan')::DOUBLE AS "\0"
  FROM packaging
  LEFT JOIN normal_forms ON raw_text = description
)
GROUP BY ALL
