-- Keys in flights that do not match exactly one airport or plane.
WITH used AS (
  SELECT r.relation, r.key_value, count(*) AS n_flights
  FROM (SELECT unnest([{'relation': 'origin', 'key_value': origin}, {'relation': 'dest', 'key_value': dest},
                       {'relation': 'tailnum', 'key_value': tailnum}]) AS r FROM flights) GROUP BY ALL),
listed AS (
  SELECT unnest(['origin', 'dest']) AS relation, faa AS key_value, airports::VARCHAR AS record FROM airports
  UNION ALL SELECT 'tailnum', tailnum, planes::VARCHAR FROM planes)
SELECT relation, key_value, any_value(n_flights) AS n_flights, count(record) AS n_matches,
       count(DISTINCT record) AS n_versions
FROM used LEFT JOIN listed USING (relation, key_value) GROUP BY relation, key_value HAVING count(record) <> 1
