-- Community records with ? as NULL and the measures typed.
SELECT
  CASE WHEN state = '?' THEN NULL ELSE state END AS state,
  CASE WHEN county = '?' THEN NULL ELSE county END AS county,
  CASE WHEN community = '?' THEN NULL ELSE community END AS community,
  CASE WHEN communityname = '?' THEN NULL ELSE communityname END AS communityname,
  CASE WHEN fold = '?' THEN NULL ELSE fold END AS fold,
  CASE WHEN population <> '?' AND regexp_matches(trim(population), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(population) AS DOUBLE) END AS population,
  CASE WHEN householdsize <> '?' AND regexp_matches(trim(householdsize), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(householdsize) AS DOUBLE) END AS householdsize,
  CASE WHEN racepctblack <> '?' AND regexp_matches(trim(racepctblack), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(racepctblack) AS DOUBLE) END AS racepctblack,
  CASE WHEN racePctWhite <> '?' AND regexp_matches(trim(racePctWhite), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(racePctWhite) AS DOUBLE) END AS racePctWhite,
  CASE WHEN racePctAsian <> '?' AND regexp_matches(trim(racePctAsian), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(racePctAsian) AS DOUBLE) END AS racePctAsian,
  CASE WHEN racePctHisp <> '?' AND regexp_matches(trim(racePctHisp), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(racePctHisp) AS DOUBLE) END AS racePctHisp,
  CASE WHEN agePct12t21 <> '?' AND regexp_matches(trim(agePct12t21), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(agePct12t21) AS DOUBLE) END AS agePct12t21,
  CASE WHEN agePct12t29 <> '?' AND regexp_matches(trim(agePct12t29), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(agePct12t29) AS DOUBLE) END AS agePct12t29,
  CASE WHEN agePct65up <> '?' AND regexp_matches(trim(agePct65up), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(agePct65up) AS DOUBLE) END AS agePct65up,
  CASE WHEN pctUrban <> '?' AND regexp_matches(trim(pctUrban), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(pctUrban) AS DOUBLE) END AS pctUrban,
  CASE WHEN medIncome <> '?' AND regexp_matches(trim(medIncome), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(medIncome) AS DOUBLE) END AS medIncome,
  CASE WHEN pctWWage <> '?' AND regexp_matches(trim(pctWWage), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(pctWWage) AS DOUBLE) END AS pctWWage,
  CASE WHEN medFamInc <> '?' AND regexp_matches(trim(medFamInc), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(medFamInc) AS DOUBLE) END AS medFamInc,
  CASE WHEN perCapInc <> '?' AND regexp_matches(trim(perCapInc), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(perCapInc) AS DOUBLE) END AS perCapInc,
  CASE WHEN PctUnemployed <> '?' AND regexp_matches(trim(PctUnemployed), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(PctUnemployed) AS DOUBLE) END AS PctUnemployed,
  CASE WHEN PctPolicWhite <> '?' AND regexp_matches(trim(PctPolicWhite), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(PctPolicWhite) AS DOUBLE) END AS PctPolicWhite,
  CASE WHEN PolicOperBudg <> '?' AND regexp_matches(trim(PolicOperBudg), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(PolicOperBudg) AS DOUBLE) END AS PolicOperBudg,
  CASE WHEN PolicPerPop <> '?' AND regexp_matches(trim(PolicPerPop), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(PolicPerPop) AS DOUBLE) END AS PolicPerPop,
  CASE WHEN LemasPctOfficDrugUn <> '?' AND regexp_matches(trim(LemasPctOfficDrugUn), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(LemasPctOfficDrugUn) AS DOUBLE) END AS LemasPctOfficDrugUn,
  CASE WHEN ViolentCrimesPerPop <> '?' AND regexp_matches(trim(ViolentCrimesPerPop), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trim(ViolentCrimesPerPop) AS DOUBLE) END AS ViolentCrimesPerPop
FROM communities
