-- Flights per departure season.
WITH star AS ({{flight_star}})
SELECT flights_dep_season AS dep_season, count(*) AS n_flights FROM star GROUP BY 1
