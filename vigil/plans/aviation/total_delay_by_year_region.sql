-- Sum of non-negative delays per kind, year, side and region.
WITH star AS ({{flight_star}}),
kinds AS (
  SELECT 'dep' AS kind, flights_dep_delay AS delay, CAST(year(flights_dep_datetime) AS INTEGER) AS year, origin_region, dest_region FROM star
  UNION ALL
  SELECT 'arr' AS kind, flights_arr_delay AS delay, CAST(year(flights_dep_datetime) AS INTEGER) AS year, origin_region, dest_region FROM star
),
sides AS (
  SELECT 'origin' AS side, origin_region AS region, kind, year, delay FROM kinds
  UNION ALL
  SELECT 'dest' AS side, dest_region AS region, kind, year, delay FROM kinds
)
SELECT kind, year, side, region, CAST(sum(delay) AS BIGINT) AS total_delay
FROM sides WHERE delay >= 0 GROUP BY kind, year, side, region
