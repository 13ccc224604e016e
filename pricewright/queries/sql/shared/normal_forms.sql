-- Every description and company name with its normal form.
SELECT raw_text, trim(regexp_replace(lower(raw_text), '[\pZ\t-\r\x1c-\x1f\x{85}]+', ' ', 'g')) AS normalized
FROM (
  SELECT unnest([description, pharmaceutical_companies]) AS raw_text FROM drugs_train
  UNION SELECT unnest([description, pharmaceutical_companies]) FROM drugs_test
  UNION SELECT description FROM packaging
)
