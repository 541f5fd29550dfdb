-- The five destinations reached with the most seats.
WITH star AS ({{flight_star}})
SELECT flights_dest AS dest, CAST(sum(planes_seats) AS BIGINT) AS total_seats FROM star GROUP BY flights_dest
ORDER BY total_seats DESC NULLS LAST, dest ASC NULLS LAST LIMIT 5
