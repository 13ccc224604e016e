-- One row for each category cell of the training rows.
SELECT drug_id, column_name, category
FROM prepare_training_table
UNPIVOT INCLUDE NULLS (
  category FOR column_name IN (
    marketing_authorization_status, marketing_status, approved_for_hospital_use,
    marketing_authorization_process, dosage_form, route_of_administration
  )
)
