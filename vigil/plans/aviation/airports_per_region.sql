-- Distinct airport names served per side and region.
WITH star AS ({{flight_star}})
SELECT 'origin' AS side, origin_region AS region, count(DISTINCT origin_name) AS n_airports FROM star GROUP BY origin_region
UNION ALL
SELECT 'dest' AS side, dest_region AS region, count(DISTINCT dest_name) AS n_airports FROM star GROUP BY dest_region
