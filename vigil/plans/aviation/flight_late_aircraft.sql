-- Late departures with the plane's flight before on that day.
WITH c AS ({{flight_cleaning}}), f AS (SELECT *, row_number() OVER () AS id FROM c),
known AS (FROM f WHERE tailnum NOT IN ('', 'NA') AND dep_datetime IS NOT NULL),
before AS (
  SELECT a.id, max(struct_pack(t := b.dep_datetime, d := b.arr_delay)) AS p
  FROM known a JOIN known b ON a.tailnum = b.tailnum AND a.dep_datetime::DATE = b.dep_datetime::DATE
    AND b.dep_datetime < a.dep_datetime
  WHERE a.dep_delay > 0 GROUP BY a.id)
SELECT carrier, flight, tailnum, origin, dest, dep_datetime, dep_delay, p.t AS previous_departure,
       p.d AS previous_arr_delay,
       CASE WHEN f.id NOT IN (SELECT id FROM known) THEN NULL WHEN p IS NULL OR p.d < 0 THEN 0
            ELSE least(dep_delay, p.d) END AS inherited_delay
FROM f LEFT JOIN before USING (id) WHERE dep_delay > 0
