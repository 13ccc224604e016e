-- The rows of both drug tables, with everything that is derived from a row alone.
SELECT
  drug.*,
  pack.normalized AS lower_description,
  maker.normalized AS company,
  try_cast(regexp_extract(
    replace(reimbursement_rate, '%', ''), '^[\pZ\t-\r\x{85}]*([+-]?[0-9]{1,18})[\pZ\t-\r\x{85}]*$', 1
  ) AS BIGINT) / 100 AS rate,
  declared.day AS declared_on,
  authorized.day AS authorized_on,
  (declared.day - DATE '2024-01-01') / 7 AS marketing_declaration_cycle,
  (authorized.day - DATE '2024-01-01') / 7 AS marketing_authorization_cycle,
  if(authorized.day IS NULL, NULL, (declared.day - DATE '1970-01-01') / 7) AS marketing_cycle,
  coalesce(isfinite(price) AND price > 0, false) AS has_price
FROM (
  SELECT 'drugs_train' AS table_name, * FROM drugs_train
  UNION ALL BY NAME SELECT 'drugs_test' AS table_name, * FROM drugs_test
) AS drug
LEFT JOIN normal_forms AS pack ON pack.raw_text = description
LEFT JOIN normal_forms AS maker ON maker.raw_text = pharmaceutical_companies
LEFT JOIN parsed_dates AS declared ON declared.raw_date = marketing_declaration_date
LEFT JOIN parsed_dates AS authorized ON authorized.raw_date = marketing_authorization_date
