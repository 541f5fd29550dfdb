-- Weighted population and high earners per characteristic and value.
WITH c AS ({{census_prepare}}),
long AS (FROM c UNPIVOT INCLUDE NULLS (value FOR characteristic IN (
  workclass, education, marital_status, occupation, relationship, race, sex, native_country)))
SELECT characteristic, value, count(*) AS n_rows, CAST(sum(fnlwgt) AS BIGINT) AS population,
       sum(fnlwgt) / nullif((SELECT sum(fnlwgt) FROM c), 0) AS share,
       coalesce(sum(fnlwgt) FILTER (income IN ('>50K', '>50K.')), CASE WHEN count(income) > 0 THEN 0 END)
         / nullif(sum(fnlwgt) FILTER (income IS NOT NULL), 0) AS high_earner_share
FROM long GROUP BY characteristic, value
