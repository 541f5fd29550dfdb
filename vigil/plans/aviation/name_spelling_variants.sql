-- Spellings at most two edits apart, case and white space aside.
WITH raw AS (
  SELECT 'manufacturer' AS field, manufacturer AS s FROM planes UNION ALL SELECT 'name', name FROM airports),
c AS (
  SELECT field, s, count(*) AS n, trim(regexp_replace(lower(s), '[ \t\r\n]+', ' ', 'g')) AS form
  FROM raw WHERE s IS NOT NULL GROUP BY field, s)
SELECT a.field, a.s AS spelling_a, b.s AS spelling_b, CAST(levenshtein(a.form, b.form) AS INTEGER) AS edits, a.n AS n_a, b.n AS n_b
FROM c a JOIN c b ON a.field = b.field AND (a.n > b.n OR a.n = b.n AND a.s < b.s)
WHERE a.form <> '' AND b.form <> '' AND levenshtein(a.form, b.form) <= 2
