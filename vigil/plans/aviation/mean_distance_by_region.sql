-- Unrounded mean distance per side and region.
WITH star AS ({{flight_star}}),
sides AS (
  SELECT 'origin' AS side, origin_region AS region, flights_distance FROM star
  UNION ALL
  SELECT 'dest' AS side, dest_region AS region, flights_distance FROM star
)
SELECT side, region, CAST(sum(flights_distance) AS DOUBLE) / count(flights_distance) AS mean_distance FROM sides GROUP BY side, region
