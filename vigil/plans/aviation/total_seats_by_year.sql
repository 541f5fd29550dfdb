-- Seats flown per year.
WITH star AS ({{flight_star}})
SELECT CAST(year(flights_dep_datetime) AS INTEGER) AS year, CAST(sum(planes_seats) AS BIGINT) AS total_seats
FROM star GROUP BY 1
