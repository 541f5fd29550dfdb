-- Twenty community names with the largest racepctblack.
WITH c AS ({{communities_prepare}})
SELECT communityname, max(racepctblack) AS max_value FROM c GROUP BY communityname
ORDER BY max_value DESC NULLS LAST, communityname ASC NULLS LAST LIMIT 20
