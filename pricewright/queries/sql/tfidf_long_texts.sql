WITH folded AS (
  SELECT
    doc_id,
    array_to_string(list_transform(
      string_split(lower(text), ''),
      lambda letter: if(
        unicode(letter) < 128, letter,
        coalesce(special[letter], regexp_replace(strip_accents(letter), '[^[:ascii:]]', '', 'g'))
      )
    ), '') AS text
  FROM (SELECT *, (SELECT map(list(letter), list(folded)) FROM folded_characters) AS special FROM documents)
),
counts AS (
  SELECT doc_id, term, count(*) AS term_count
  FROM (SELECT doc_id, unnest(regexp_extract_all(text, '\w\w+')) AS term FROM folded)
  GROUP BY doc_id, term
),
vocabulary AS (
  SELECT
    term,
    row_number() OVER (ORDER BY term) - 1 AS term_index,
    ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) + 1 AS idf
  FROM counts
  GROUP BY term
)
SELECT
  doc_id,
  term,
  term_index,
  term_count,
  term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY doc_id)) AS weight
FROM counts
JOIN vocabulary USING (term)
