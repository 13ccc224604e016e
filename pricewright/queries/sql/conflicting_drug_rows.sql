WITH variants AS (SELECT DISTINCT * REPLACE (nullif(price::VARCHAR, 'nan') AS price) FROM drugs_train),
cells AS (
  SELECT
    drug_id,
    unnest(json_keys(to_json(struct_pack(*COLUMNS(* EXCLUDE (drug_id)))))) AS column_name,
    unnest([*COLUMNS(* EXCLUDE (drug_id))]) AS cell,
    unnest(range(12)) AS place
  FROM variants
)
SELECT drug_id, n_variants, string_agg(column_name, ',' ORDER BY place) AS differing_columns
FROM (
  SELECT drug_id, column_name, place, count(*) AS n_variants
  FROM cells
  GROUP BY ALL
  HAVING count(DISTINCT [cell]) > 1
)
GROUP BY drug_id, n_variants
