-- The five (model, destination) pairs with the most flights, known models only.
WITH star AS ({{flight_star}})
SELECT planes_model AS model, flights_dest AS dest, count(*) AS n_flights
FROM star WHERE planes_model IS NOT NULL GROUP BY 1, 2
ORDER BY n_flights DESC NULLS LAST, model ASC NULLS LAST, dest ASC NULLS LAST LIMIT 5
