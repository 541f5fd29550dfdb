-- People per sex and their share of all rows.
WITH p AS ({{census_prepare}})
SELECT sex, n, CAST((200 * n + total) // (2 * total) AS DOUBLE) / 100 AS share
FROM (SELECT sex, count(*) AS n, sum(count(*)) OVER () AS total FROM p GROUP BY sex) g
