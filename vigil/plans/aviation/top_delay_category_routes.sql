-- The five (category, destination, origin) groups with the most flights.
WITH star AS ({{flight_star}})
SELECT flights_dep_delay_category AS dep_delay_category, flights_dest AS dest, flights_origin AS origin, count(*) AS n_flights
FROM star WHERE flights_dep_delay_category IS DISTINCT FROM 'ANTECIPATED' GROUP BY 1, 2, 3
ORDER BY n_flights DESC NULLS LAST, dep_delay_category ASC NULLS LAST, dest ASC NULLS LAST, origin ASC NULLS LAST LIMIT 5
