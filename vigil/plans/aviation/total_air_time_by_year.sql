-- Total air time per year.
WITH star AS ({{flight_star}})
SELECT CAST(year(flights_dep_datetime) AS INTEGER) AS year, CAST(sum(flights_air_time) AS BIGINT) AS total_air_time
FROM star GROUP BY 1
