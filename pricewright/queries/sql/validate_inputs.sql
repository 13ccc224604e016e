SELECT *
FROM (
  SELECT
    table_name,
    drug_id,
    if(description IS NULL, 'missing', NULL) AS description,
    if(pharmaceutical_companies IS NULL, 'missing', NULL) AS pharmaceutical_companies,
    CASE
      WHEN reimbursement_rate IS NULL THEN 'missing'
      WHEN rate IS NULL THEN 'unparsable'
    END AS reimbursement_rate,
    if(marketing_declaration_date IS NOT NULL AND declared_on IS NULL, 'unparsable', NULL)
      AS marketing_declaration_date,
    if(marketing_authorization_date IS NOT NULL AND authorized_on IS NULL, 'unparsable', NULL)
      AS marketing_authorization_date,
    CASE
      WHEN table_name = 'drugs_test' THEN NULL
      WHEN price IS NULL OR isnan(price) THEN 'missing'
      WHEN NOT has_price THEN 'out_of_range'
      WHEN ln(price) <= -1 THEN 'too_low'
    END AS price
  FROM clean_drugs
) UNPIVOT (problem FOR column_name IN (COLUMNS(* EXCLUDE (table_name, drug_id))))
UNION ALL
SELECT 'packaging', NULL, 'description', 'missing' FROM packaging WHERE description IS NULL
UNION ALL
SELECT 'ingredients', drug_id, 'active_ingredient', 'missing' FROM ingredients WHERE active_ingredient IS NULL
