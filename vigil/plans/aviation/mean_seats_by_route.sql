-- Unrounded mean seats per route.
WITH star AS ({{flight_star}})
SELECT flights_origin AS origin, flights_dest AS dest, CAST(sum(planes_seats) AS DOUBLE) / count(planes_seats) AS mean_seats
FROM star GROUP BY flights_origin, flights_dest
