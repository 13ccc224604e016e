WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM prepare_scoring_table),
numbers AS (
  SELECT
    row_no,
    map(list(feature_name), list(coalesce(amount, mean_value))) AS number,
    count(*) - count(amount) AS n_filled
  FROM (
    SELECT * FROM numbered
    UNPIVOT INCLUDE NULLS (amount FOR feature_name IN (COLUMNS('cycle$|^label_|^count_|^reimbursement_rate$')))
  )
  JOIN column_means USING (feature_name)
  GROUP BY row_no
),
texts AS (
  SELECT
    row_no,
    map(
      list(column_name),
      list(CASE WHEN category IS NULL THEN mode_value WHEN code IS NULL THEN '<unknown>' ELSE category END)
    ) AS text,
    count(*) - count(category) AS n_filled,
    count(category) - count(code) AS n_masked
  FROM (
    SELECT * FROM numbered
    UNPIVOT INCLUDE NULLS (category FOR column_name IN (
      marketing_authorization_status, marketing_status, approved_for_hospital_use,
      marketing_authorization_process, dosage_form, route_of_administration
    ))
  )
  JOIN column_modes USING (column_name)
  LEFT JOIN category_dictionary USING (column_name, category)
  GROUP BY row_no
)
SELECT
  drug_id,
  number['marketing_declaration_cycle'] AS marketing_declaration_cycle,
  number['marketing_authorization_cycle'] AS marketing_authorization_cycle,
  number['marketing_cycle'] AS marketing_cycle,
  number['label_plaquette'] AS label_plaquette,
  number['label_ampoule'] AS label_ampoule,
  number['label_flacon'] AS label_flacon,
  number['label_tube'] AS label_tube,
  number['label_stylo'] AS label_stylo,
  number['label_seringue'] AS label_seringue,
  number['label_pilulier'] AS label_pilulier,
  number['label_sachet'] AS label_sachet,
  number['label_comprime'] AS label_comprime,
  number['label_gelule'] AS label_gelule,
  number['label_film'] AS label_film,
  number['label_poche'] AS label_poche,
  number['label_capsule'] AS label_capsule,
  number['count_plaquette'] AS count_plaquette,
  number['count_ampoule'] AS count_ampoule,
  number['count_flacon'] AS count_flacon,
  number['count_tube'] AS count_tube,
  number['count_stylo'] AS count_stylo,
  number['count_seringue'] AS count_seringue,
  number['count_pilulier'] AS count_pilulier,
  number['count_sachet'] AS count_sachet,
  number['count_comprime'] AS count_comprime,
  number['count_gelule'] AS count_gelule,
  number['count_film'] AS count_film,
  number['count_poche'] AS count_poche,
  number['count_capsule'] AS count_capsule,
  number['count_ml'] AS count_ml,
  number['reimbursement_rate'] AS reimbursement_rate,
  text['marketing_authorization_status'] AS marketing_authorization_status,
  text['marketing_status'] AS marketing_status,
  text['approved_for_hospital_use'] AS approved_for_hospital_use,
  text['marketing_authorization_process'] AS marketing_authorization_process,
  text['dosage_form'] AS dosage_form,
  text['route_of_administration'] AS route_of_administration,
  (numbers.n_filled + texts.n_filled)::INT AS n_filled,
  n_masked::INT AS n_masked
FROM numbered
JOIN numbers USING (row_no)
JOIN texts USING (row_no)
