-- Mean air time per side and region, rounded half up to 2 places.
WITH star AS ({{flight_star}}),
sides AS (
  SELECT 'origin' AS side, origin_region AS region, flights_air_time FROM star
  UNION ALL
  SELECT 'dest' AS side, dest_region AS region, flights_air_time FROM star
)
SELECT side, region, CASE WHEN count(flights_air_time) > 0 THEN CAST(sign(sum(flights_air_time)) * ((200 * abs(sum(flights_air_time)) + count(flights_air_time)) // (2 * count(flights_air_time))) AS DOUBLE) / 100 END AS mean_air_time
FROM sides GROUP BY side, region
