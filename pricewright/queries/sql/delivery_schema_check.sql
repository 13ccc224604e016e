SELECT
  delivery_id,
  CASE WHEN names = [] THEN 'empty' WHEN list_has_all(names, expected) THEN 'ok' ELSE 'missing_columns' END
    AS status,
  array_to_string(list_sort(list_filter(expected, lambda name: name NOT IN names)), ',')
    AS missing_columns,
  array_to_string(list_sort(list_distinct(list_filter(names, lambda name: name NOT IN expected))), ',')
    AS extra_columns,
  len(records) AS n_records,
  len(list_filter(records, lambda fields: len(fields) < len(names))) AS n_short,
  len(list_filter(records, lambda fields: len(fields) > len(names))) AS n_long
FROM delivered_files
