-- The five (destination, month) pairs with the most flights.
WITH star AS ({{flight_star}})
SELECT flights_dest AS dest, CAST(month(flights_dep_datetime) AS INTEGER) AS month, count(*) AS n_flights
FROM star GROUP BY 1, 2
ORDER BY n_flights DESC NULLS LAST, dest ASC NULLS LAST, month ASC NULLS LAST LIMIT 5
