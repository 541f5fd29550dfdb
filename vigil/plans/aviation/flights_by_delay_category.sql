-- Flights per departure-delay category, early departures left out.
WITH star AS ({{flight_star}})
SELECT flights_dep_delay_category AS dep_delay_category, count(*) AS n_flights
FROM star WHERE flights_dep_delay_category IS DISTINCT FROM 'ANTECIPATED' GROUP BY 1
