SELECT
  drug_id,
  reimbursement_rate AS raw_rate,
  rate,
  CASE WHEN raw_rate IS NULL THEN 'missing' WHEN rate IS NULL THEN 'unparsable' ELSE 'ok' END AS status
FROM clean_drugs
WHERE table_name = 'drugs_train'
