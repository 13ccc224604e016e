-- Every ingredient text and normalised description or company, folded to ASCII, with its terms.
SELECT *, regexp_extract_all(folded, '\w\w+') AS terms
FROM (
  SELECT
    text_value,
    array_to_string(list_transform(
      string_split(lower(text_value), ''),
      lambda letter: if(
        unicode(letter) < 128, letter,
        coalesce(special[letter], regexp_replace(strip_accents(letter), '[^[:ascii:]]', '', 'g'))
      )
    ), '') AS folded
  FROM (
    SELECT *, (SELECT map(list(letter), list(folded)) FROM folded_characters) AS special
    FROM (SELECT active_ingredient AS text_value FROM ingredients UNION SELECT normalized FROM normal_forms)
  )
)
