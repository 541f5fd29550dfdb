-- Total distance per year.
WITH star AS ({{flight_star}})
SELECT CAST(year(flights_dep_datetime) AS INTEGER) AS year, CAST(sum(flights_distance) AS BIGINT) AS total_distance
FROM star GROUP BY 1
