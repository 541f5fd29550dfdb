-- The five destinations with the most flights.
WITH star AS ({{flight_star}})
SELECT flights_dest AS dest, count(flights_dest) AS n_flights FROM star GROUP BY flights_dest
ORDER BY n_flights DESC NULLS LAST, dest ASC NULLS LAST LIMIT 5
