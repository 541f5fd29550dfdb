-- Total air time per side and region.
WITH star AS ({{flight_star}}),
sides AS (
  SELECT 'origin' AS side, origin_region AS region, flights_air_time FROM star
  UNION ALL
  SELECT 'dest' AS side, dest_region AS region, flights_air_time FROM star
)
SELECT side, region, CAST(sum(flights_air_time) AS BIGINT) AS total_air_time FROM sides GROUP BY side, region
