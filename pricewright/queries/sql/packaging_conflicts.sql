WITH cells AS (
  SELECT
    lower_description,
    unnest(json_keys(to_json(struct_pack(*COLUMNS('^(label|count)_'))))) AS feature_name,
    unnest([*COLUMNS('^(label|count)_')]) AS amount,
    unnest(range(27)) AS place
  FROM dedup_packaging
  WHERE lower_description IS NOT NULL
),
differing AS (
  SELECT lower_description, feature_name, place, count(*) AS n_variants
  FROM cells
  GROUP BY ALL
  HAVING count(DISTINCT [amount]) > 1
)
SELECT
  lower_description,
  n_variants,
  string_agg(feature_name, ',' ORDER BY place) AS differing_features,
  (SELECT count(*) FROM clean_drugs AS drug WHERE drug.lower_description = differing.lower_description)
    AS n_drug_rows
FROM differing
GROUP BY lower_description, n_variants
