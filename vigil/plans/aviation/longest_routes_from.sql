-- The five longest routes from PDX by maximum distance.
WITH star AS ({{flight_star}})
SELECT 'PDX' AS origin, flights_dest AS dest, max(flights_distance) AS max_distance
FROM star WHERE flights_origin = 'PDX' GROUP BY flights_dest
ORDER BY max_distance DESC NULLS LAST, dest ASC NULLS LAST LIMIT 5
