-- Ceiling of the mean air time per route.
WITH star AS ({{flight_star}})
SELECT flights_origin AS origin, flights_dest AS dest, CAST(ceil(avg(flights_air_time)) AS BIGINT) AS mean_air_time
FROM star GROUP BY flights_origin, flights_dest
