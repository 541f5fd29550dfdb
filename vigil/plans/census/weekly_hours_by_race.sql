-- Ceiling of the mean weekly hours per race.
WITH p AS ({{census_prepare}})
SELECT race, CAST(ceil(avg(hours_per_week)) AS BIGINT) AS mean_hours FROM p GROUP BY race
ORDER BY mean_hours DESC NULLS LAST, race ASC NULLS LAST
