-- People earning over 50K per work class.
WITH p AS ({{census_prepare}})
SELECT workclass, count(*) AS n FROM p WHERE income = '>50K' GROUP BY workclass
ORDER BY n DESC, workclass ASC NULLS LAST
