-- Rows and missing values per measure and state.
WITH c AS (SELECT * EXCLUDE (county, community, communityname, fold) FROM ({{communities_prepare}})),
long AS (FROM c UNPIVOT INCLUDE NULLS (v FOR measure IN (* EXCLUDE (state))))
SELECT measure, state, count(*) AS n_rows, count(*) - count(v) AS n_missing, (count(*) - count(v)) / count(*) AS missing_share
FROM long GROUP BY ALL
