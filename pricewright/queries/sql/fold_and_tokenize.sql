SELECT
  drug_id,
  active_ingredient,
  folded,
  coalesce(array_to_string(terms, ' '), '') AS tokens,
  coalesce(len(terms), 0)::INT AS n_tokens
FROM ingredients
LEFT JOIN folded_texts ON text_value = active_ingredient
