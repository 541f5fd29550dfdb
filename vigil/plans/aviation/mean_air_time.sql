-- Ceiling of the mean air time.
WITH star AS ({{flight_star}})
SELECT CAST(ceil(avg(flights_air_time)) AS BIGINT) AS mean_air_time FROM star
