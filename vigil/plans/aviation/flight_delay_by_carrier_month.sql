-- Punctual share and mean lateness per carrier and calendar month.
WITH s AS ({{flight_star}})
SELECT flights_carrier AS carrier, CAST(month(flights_dep_datetime) AS INTEGER) AS month, count(*) AS n_flights,
       count(*) FILTER (flights_dep_delay <= 0) / count(*) AS dep_on_time_share,
       avg(flights_dep_delay) FILTER (flights_dep_delay > 0) AS mean_dep_delay,
       count(*) FILTER (flights_arr_delay <= 0) / count(*) AS arr_on_time_share,
       avg(flights_arr_delay) FILTER (flights_arr_delay > 0) AS mean_arr_delay
FROM s GROUP BY ALL
