-- Sum of positive delays per kind and year.
WITH star AS ({{flight_star}}),
kinds AS (
  SELECT 'dep' AS kind, flights_dep_delay AS delay, CAST(year(flights_dep_datetime) AS INTEGER) AS year FROM star
  UNION ALL
  SELECT 'arr' AS kind, flights_arr_delay AS delay, CAST(year(flights_dep_datetime) AS INTEGER) AS year FROM star
)
SELECT kind, year, CAST(sum(delay) AS BIGINT) AS total_delay FROM kinds WHERE delay > 0 GROUP BY kind, year
