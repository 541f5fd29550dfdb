-- Ceiling of the mean distance.
WITH star AS ({{flight_star}})
SELECT CAST(ceil(avg(flights_distance)) AS BIGINT) AS mean_distance FROM star
