-- Mean positive delay per kind, origin region and destination region.
WITH star AS ({{flight_star}}),
kinds AS (
  SELECT 'dep' AS kind, flights_dep_delay AS delay, origin_region, dest_region FROM star
  UNION ALL
  SELECT 'arr' AS kind, flights_arr_delay AS delay, origin_region, dest_region FROM star
)
SELECT kind, origin_region, dest_region, CASE WHEN count(delay) > 0 THEN CAST(sign(sum(delay)) * ((200 * abs(sum(delay)) + count(delay)) // (2 * count(delay))) AS DOUBLE) / 100 END AS mean_delay
FROM kinds WHERE delay > 0 GROUP BY kind, origin_region, dest_region
