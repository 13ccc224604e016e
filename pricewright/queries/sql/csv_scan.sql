SELECT
  delivery_id,
  cells[list_position(names, 'drug_id')] AS drug_id,
  cells[list_position(names, 'description')] AS description,
  cells[list_position(names, 'pharmaceutical_companies')] AS pharmaceutical_companies,
  cells[list_position(names, 'reimbursement_rate')] AS reimbursement_rate,
  cells[list_position(names, 'marketing_declaration_date')] AS marketing_declaration_date,
  cells[list_position(names, 'marketing_authorization_date')] AS marketing_authorization_date,
  cells[list_position(names, 'marketing_authorization_status')] AS marketing_authorization_status,
  cells[list_position(names, 'marketing_status')] AS marketing_status,
  cells[list_position(names, 'approved_for_hospital_use')] AS approved_for_hospital_use,
  cells[list_position(names, 'marketing_authorization_process')] AS marketing_authorization_process,
  cells[list_position(names, 'dosage_form')] AS dosage_form,
  cells[list_position(names, 'route_of_administration')] AS route_of_administration
FROM (
  SELECT
    *,
    list_transform(fields, lambda field: if(field IN (
      '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#NA',
      '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ), NULL, field)) AS cells
  FROM (SELECT delivery_id, names, expected, unnest(records) AS fields FROM delivered_files)
  WHERE list_has_all(names, expected) AND len(fields) <= len(names)
)
