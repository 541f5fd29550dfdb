-- Twenty community names with the largest wage share, with income per head.
WITH c AS ({{communities_prepare}})
SELECT communityname, max(pctWWage) AS max_pctWWage, max(perCapInc) AS max_perCapInc FROM c GROUP BY communityname
ORDER BY max_pctWWage DESC NULLS LAST, communityname ASC NULLS LAST LIMIT 20
