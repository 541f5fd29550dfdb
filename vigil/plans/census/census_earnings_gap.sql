-- Share of high earners by sex within each education and occupation, and for an equal mix of these.
WITH c AS (
  SELECT education, occupation, sex, fnlwgt::BIGINT AS w, income IN ('>50K', '>50K.') AS high
  FROM ({{census_prepare}}) WHERE sex IN ('Female', 'Male') AND income IS NOT NULL),
g AS (
  SELECT education, occupation, sum(w) AS w,
         coalesce(sum(w) FILTER (sex = 'Female' AND high), 0) / nullif(sum(w) FILTER (sex = 'Female'), 0) AS f,
         coalesce(sum(w) FILTER (sex = 'Male' AND high), 0) / nullif(sum(w) FILTER (sex = 'Male'), 0) AS m
  FROM c GROUP BY education, occupation),
x AS (SELECT *, CASE WHEN m - f IS NOT NULL THEN w / (SELECT sum(w) FROM g WHERE m - f IS NOT NULL) END AS mix FROM g)
SELECT 'group' AS level, education, occupation, f AS female_share, m AS male_share, m - f AS gap, mix AS mix_share FROM x
UNION ALL
SELECT 'all', NULL, NULL, sum(mix * f), sum(mix * m), sum(mix * (m - f)), CASE WHEN count(mix) > 0 THEN 1.0::DOUBLE END FROM x
