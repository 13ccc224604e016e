SELECT
  date_trunc('week', sent_at)::DATE AS week_start,
  column_name,
  count(*) AS n_records,
  count(*) - count(category) AS n_missing,
  count(category) - count(code) AS n_unseen
FROM (
  SELECT * FROM csv_scan
  UNPIVOT INCLUDE NULLS (category FOR column_name IN (
    marketing_authorization_status, marketing_status, approved_for_hospital_use,
    marketing_authorization_process, dosage_form, route_of_administration
  ))
)
JOIN drug_deliveries USING (delivery_id)
LEFT JOIN category_dictionary USING (column_name, category)
GROUP BY ALL
