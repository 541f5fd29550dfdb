-- The twenty (season, destination) pairs with the most flights.
WITH star AS ({{flight_star}})
SELECT flights_dep_season AS dep_season, flights_dest AS dest, count(*) AS n_flights FROM star GROUP BY 1, 2
ORDER BY n_flights DESC NULLS LAST, dep_season ASC NULLS LAST, dest ASC NULLS LAST LIMIT 20
