-- The five plane models with the most flights.
WITH star AS ({{flight_star}})
SELECT planes_model AS model, count(*) AS n_flights FROM star GROUP BY planes_model
ORDER BY n_flights DESC NULLS LAST, model ASC NULLS LAST LIMIT 5
