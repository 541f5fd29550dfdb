-- One record per airport and plane: in each column the text that passes its flag, then the most frequent one.
WITH cells AS (
  SELECT 'airports' AS table_name, faa AS key_value, unnest([{i: 0, t: faa, ok: qa_faa IS NULL}, {i: 1, t: name, ok: qa_name IS NULL}, {i: 2, t: lat, ok: qa_lat IS NULL}, {i: 3, t: lon, ok: qa_lon IS NULL}, {i: 4, t: alt, ok: qa_alt IS NULL}, {i: 5, t: tz, ok: qa_tz IS NULL}, {i: 6, t: dst, ok: qa_dst IS NULL}], recursive := true)
  FROM ({{airport_quality_flags}}) WHERE faa IS NOT NULL
  UNION ALL
  SELECT 'planes' AS table_name, tailnum AS key_value, unnest([{i: 0, t: tailnum, ok: qa_tailnum IS NULL}, {i: 1, t: year, ok: qa_year IS NULL}, {i: 2, t: type, ok: qa_type IS NULL}, {i: 3, t: manufacturer, ok: qa_manufacturer IS NULL}, {i: 4, t: model, ok: qa_model IS NULL}, {i: 5, t: engines, ok: qa_engines IS NULL}, {i: 6, t: seats, ok: qa_seats IS NULL}, {i: 7, t: speed, ok: qa_speed IS NULL}, {i: 8, t: engine, ok: qa_engine IS NULL}], recursive := true)
  FROM ({{plane_quality_flags}}) WHERE tailnum IS NOT NULL),
texts AS (SELECT table_name, key_value, i, t, count(*) AS n, bool_or(ok) AS ok FROM cells GROUP BY ALL),
columns AS (
  SELECT table_name, key_value, i, first(t ORDER BY t IS NULL, ok DESC, n DESC, t) AS t, count(t) > 1 AS conflict, sum(n) AS n
  FROM texts GROUP BY table_name, key_value, i)
SELECT table_name, key_value, list(t ORDER BY i) AS record, CAST(max(n) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (conflict) AS INTEGER) AS n_conflicts
FROM columns GROUP BY table_name, key_value
