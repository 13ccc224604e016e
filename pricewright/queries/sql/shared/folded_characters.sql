-- DuckDB has no NFKD. `strip_accents` covers accented letters; these are the other characters of
-- product texts that decompose to ASCII, with what they become.
SELECT * FROM (VALUES
  ('½', '12'), ('¼', '14'), ('¾', '34'), ('²', '2'), ('³', '3'), ('ª', 'a'), ('º', 'o'),
  ('ﬁ', 'fi'), ('ﬂ', 'fl'), ('™', 'TM'), ('…', '...'), ('´', ' '), ('¨', ' ')
) AS known(letter, folded)
UNION ALL
-- The no-break, fixed-width and ideographic spaces.
SELECT chr(code::INT), ' ' FROM unnest([160, 8239, 8287, 12288] || range(8192, 8203)) AS spaces(code)
UNION ALL
-- The full-width forms of ASCII.
SELECT chr((65248 + code)::INT), chr(code::INT) FROM range(33, 127) AS printable(code)
