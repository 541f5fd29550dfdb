-- Ceiling of the mean distance per route.
WITH star AS ({{flight_star}})
SELECT flights_origin AS origin, flights_dest AS dest, CAST(ceil(avg(flights_distance)) AS BIGINT) AS mean_distance
FROM star GROUP BY flights_origin, flights_dest
