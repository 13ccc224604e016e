SELECT
  drug_id, declared_on, authorized_on,
  marketing_declaration_cycle, marketing_authorization_cycle, marketing_cycle,
  (declared_on - authorized_on) / 7 AS elapsed_cycle
FROM clean_drugs
WHERE table_name = 'drugs_train'
