SELECT
  drug_id,
  drug.lower_description,
  marketing_declaration_cycle, marketing_authorization_cycle, marketing_cycle,
  pack.* EXCLUDE (lower_description, n_copies),
  rate AS reimbursement_rate,
  marketing_authorization_status, marketing_status, approved_for_hospital_use,
  marketing_authorization_process, dosage_form, route_of_administration,
  active_ingredient,
  company AS pharmaceutical_companies,
  price,
  ln(price) AS logprice
FROM clean_drugs AS drug
JOIN dedup_packaging AS pack ON pack.lower_description = drug.lower_description
JOIN ingredients USING (drug_id)
WHERE has_price
