-- Total distance per year, side and region.
WITH star AS ({{flight_star}}),
sides AS (
  SELECT 'origin' AS side, origin_region AS region, CAST(year(flights_dep_datetime) AS INTEGER) AS year, flights_distance FROM star
  UNION ALL
  SELECT 'dest' AS side, dest_region AS region, CAST(year(flights_dep_datetime) AS INTEGER) AS year, flights_distance FROM star
)
SELECT year, side, region, CAST(sum(flights_distance) AS BIGINT) AS total_distance FROM sides GROUP BY year, side, region
