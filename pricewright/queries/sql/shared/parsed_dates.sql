-- Every date text of the drug tables that is a real day.
SELECT raw_date, try_strptime(replace(raw_date, '-', ''), '%Y%m%d')::DATE AS day
FROM (
  SELECT unnest([marketing_declaration_date, marketing_authorization_date]) AS raw_date FROM drugs_train
  UNION SELECT unnest([marketing_declaration_date, marketing_authorization_date]) FROM drugs_test
)
WHERE regexp_full_match(raw_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}') AND raw_date NOT LIKE '0000%'
