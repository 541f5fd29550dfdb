-- Ceiling of the mean positive departure and arrival delay.
WITH star AS ({{flight_star}})
SELECT 'dep' AS kind, CAST(ceil(avg(flights_dep_delay) FILTER (WHERE flights_dep_delay > 0)) AS BIGINT) AS mean_delay FROM star
UNION ALL
SELECT 'arr' AS kind, CAST(ceil(avg(flights_arr_delay) FILTER (WHERE flights_arr_delay > 0)) AS BIGINT) AS mean_delay FROM star
