SELECT source_name, raw_text, normalized, count(*) AS n_rows
FROM (
  SELECT 'drug_description' AS source_name, description AS raw_text FROM drugs_train
  UNION ALL SELECT 'company', pharmaceutical_companies FROM drugs_train
  UNION ALL SELECT 'pack_description', description FROM packaging
)
JOIN normal_forms USING (raw_text)
GROUP BY ALL
