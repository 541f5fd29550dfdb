-- The five routes with the largest altitude drop.
WITH star AS ({{flight_star}})
SELECT origin, dest, altitude_drop FROM (
  SELECT DISTINCT flights_origin AS origin, flights_dest AS dest,
    CASE WHEN origin_alt - dest_alt > 0 THEN origin_alt - dest_alt END AS altitude_drop
  FROM star) r
ORDER BY altitude_drop DESC NULLS LAST, origin ASC NULLS LAST, dest ASC NULLS LAST
LIMIT 5
