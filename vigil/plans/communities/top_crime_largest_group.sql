-- Twenty rows with the highest violent-crime rate and their largest share column.
WITH c AS ({{communities_prepare}})
SELECT communityname, ViolentCrimesPerPop,
  CASE WHEN racepctblack = greatest(racepctblack, racePctWhite, racePctAsian, racePctHisp) THEN 'racepctblack'
       WHEN racePctWhite = greatest(racepctblack, racePctWhite, racePctAsian, racePctHisp) THEN 'racePctWhite'
       WHEN racePctAsian = greatest(racepctblack, racePctWhite, racePctAsian, racePctHisp) THEN 'racePctAsian'
       WHEN racePctHisp = greatest(racepctblack, racePctWhite, racePctAsian, racePctHisp) THEN 'racePctHisp' END AS largest_share_column
FROM c
ORDER BY ViolentCrimesPerPop DESC NULLS LAST, communityname ASC NULLS LAST, largest_share_column ASC NULLS LAST
LIMIT 20
