-- Each delivered file as its header and its records, which are lists of fields.
WITH split AS (
  SELECT
    delivery_id,
    sent_at,
    list_transform(
      regexp_extract_all(ltrim(coalesce(csv_text, ''), chr(65279)), '(?:"[^"]*"|[^"\r\n])+'),
      lambda line: list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
      )
    ) AS lines
  FROM drug_deliveries
)
SELECT
  delivery_id,
  sent_at,
  coalesce(lines[1], []) AS names,
  lines[2:] AS records,
  [
    'drug_id', 'description', 'pharmaceutical_companies', 'reimbursement_rate',
    'marketing_declaration_date', 'marketing_authorization_date', 'marketing_authorization_status',
    'marketing_status', 'approved_for_hospital_use', 'marketing_authorization_process',
    'dosage_form', 'route_of_administration'
  ] AS expected
FROM split
