-- Ceiling of the mean engine count per haul class.
WITH star AS ({{flight_star}})
SELECT flights_haul_duration AS haul_duration, CAST(ceil(avg(planes_engines)) AS BIGINT) AS mean_engines
FROM star WHERE planes_engines IS NOT NULL GROUP BY 1 ORDER BY haul_duration ASC NULLS FIRST
