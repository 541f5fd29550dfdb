-- Summary statistics per measure column.
WITH c AS ({{communities_prepare}})
  SELECT 'population' AS measure, count(population) AS n, count(*) - count(population) AS n_missing, min(population) AS min, max(population) AS max,
    avg(population) AS mean, CASE WHEN count(population) >= 2 THEN stddev_samp(population) END AS sd, quantile_disc(population, 0.5) AS median,
    CASE WHEN regr_sxx(ViolentCrimesPerPop, population) > 0 AND regr_syy(ViolentCrimesPerPop, population) > 0 THEN regr_sxy(ViolentCrimesPerPop, population) / sqrt(regr_sxx(ViolentCrimesPerPop, population) * regr_syy(ViolentCrimesPerPop, population)) END AS corr_target
  FROM c
UNION ALL
  SELECT 'householdsize' AS measure, count(householdsize) AS n, count(*) - count(householdsize) AS n_missing, min(householdsize) AS min, max(householdsize) AS max,
    avg(householdsize) AS mean, CASE WHEN count(householdsize) >= 2 THEN stddev_samp(householdsize) END AS sd, quantile_disc(householdsize, 0.5) AS median,
    CASE WHEN regr_sxx(ViolentCrimesPerPop, householdsize) > 0 AND regr_syy(ViolentCrimesPerPop, householdsize) > 0 THEN regr_sxy(ViolentCrimesPerPop, householdsize) / sqrt(regr_sxx(ViolentCrimesPerPop, householdsize) * regr_syy(ViolentCrimesPerPop, householdsize)) END AS corr_target
  FROM c
UNION ALL
  SELECT 'racepctblack' AS measure, count(racepctblack) AS n, count(*) - count(racepctblack) AS n_missing, min(racepctblack) AS min, max(racepctblack) AS max,
    avg(racepctblack) AS mean, CASE WHEN count(racepctblack) >= 2 THEN stddev_samp(racepctblack) END AS sd, quantile_disc(racepctblack, 0.5) AS median,
    CASE WHEN regr_sxx(ViolentCrimesPerPop, racepctblack) > 0 AND regr_syy(ViolentCrimesPerPop, racepctblack) > 0 THEN regr_sxy(ViolentCrimesPerPop, racepctblack) / sqrt(regr_sxx(ViolentCrimesPerPop, racepctblack) * regr_syy(ViolentCrimesPerPop, racepctblack)) END AS corr_target
  FROM c
UNION ALL
  SELECT 'racePctWhite' AS measure, count(racePctWhite) AS n, count(*) - count(racePctWhite) AS n_missing, min(racePctWhite) AS min, max(racePctWhite) AS max,
    avg(racePctWhite) AS mean, CASE WHEN count(racePctWhite) >= 2 THEN stddev_samp(racePctWhite) END AS sd, quantile_disc(racePctWhite, 0.5) AS median,
    CASE WHEN regr_sxx(ViolentCrimesPerPop, racePctWhite) > 0 AND regr_syy(ViolentCrimesPerPop, racePctWhite) > 0 THEN regr_sxy(ViolentCrimesPerPop, racePctWhite) / sqrt(regr_sxx(ViolentCrimesPerPop, racePctWhite) * regr_syy(ViolentCrimesPerPop, racePctWhite)) END AS corr_target
  FROM c
UNION ALL
  SELECT 'racePctAsian' AS measure, count(racePctAsian) AS n, count(*) - count(racePctAsian) AS n_missing, min(racePctAsian) AS min, max(racePctAsian) AS max,
    avg(racePctAsian) AS mean, CASE WHEN count(racePctAsian) >= 2 THEN stddev_samp(racePctAsian) END AS sd, quantile_disc(racePctAsian, 0.5) AS median,
    CASE WHEN regr_sxx(ViolentCrimesPerPop, racePctAsian) > 0 AND regr_syy(ViolentCrimesPerPop, racePctAsian) > 0 THEN regr_sxy(ViolentCrimesPerPop, racePctAsian) / sqrt(regr_sxx(ViolentCrimesPerPop, racePctAsian) * regr_syy(ViolentCrimesPerPop, racePctAsian)) END AS corr_target
  FROM c
UNION ALL
  SELECT 'racePctHisp' AS measure, count(racePctHisp) AS n, count(*) - count(racePctHisp) AS n_missing, min(racePctHisp) AS min, max(racePctHisp) AS max,
    avg(racePctHisp) AS mean, CASE WHEN count(racePctHisp) >= 2 THEN stddev_samp(racePctHisp) END AS sd, quantile_disc(racePctHisp, 0.5) AS median,
    CASE WHEN regr_sxx(ViolentCrimesPerPop, racePctHisp) > 0 AND regr_syy(ViolentCrimesPerPop, racePctHisp) > 0 THEN regr_sxy(ViolentCrimesPerPop, racePctHisp) / sqrt(regr_sxx(ViolentCrimesPerPop, racePctHisp) * regr_syy(ViolentCrimesPerPop, racePctHisp)) END AS corr_target
  FROM c
UNION ALL
  SELECT 'agePct12t21' AS measure, count(agePct12t21) AS n, count(*) - count(agePct12t21) AS n_missing, min(agePct12t21) AS min, max(agePct12t21) AS max,
    avg(agePct12t21) AS mean, CASE WHEN count(agePct12t21) >= 2 THEN stddev_samp(agePct12t21) END AS sd, quantile_disc(agePct12t21, 0.5) AS median,
    CASE WHEN regr_sxx(ViolentCrimesPerPop, agePct12t21) > 0 AND regr_syy(ViolentCrimesPerPop, agePct12t21) > 0 THEN regr_sxy(ViolentCrimesPerPop, agePct12t21) / sqrt(regr_sxx(ViolentCrimesPerPop, agePct12t21) * regr_syy(ViolentCrimesPerPop, agePct12t21)) END AS corr_target
  FROM c
UNION ALL
  SELECT 'agePct12t29' AS measure, count(agePct12t29) AS n, count(*) - count(agePct12t29) AS n_missing, min(agePct12t29) AS min, max(agePct12t29) AS max,
    avg(agePct12t29) AS mean, CASE WHEN count(agePct12t29) >= 2 THEN stddev_samp(agePct12t29) END AS sd, quantile_disc(agePct12t29, 0.5) AS median,
    CASE WHEN regr_sxx(ViolentCrimesPerPop, agePct12t29) > 0 AND regr_syy(ViolentCrimesPerPop, agePct12t29) > 0 THEN regr_sxy(ViolentCrimesPerPop, agePct12t29) / sqrt(regr_sxx(ViolentCrimesPerPop, agePct12t29) * regr_syy(ViolentCrimesPerPop, agePct12t29)) END AS corr_target
  FROM c
UNION ALL
  SELECT 'agePct65up' AS measure, count(agePct65up) AS n, count(*) - count(agePct65up) AS n_missing, min(agePct65up) AS min, max(agePct65up) AS max,
    avg(agePct65up) AS mean, CASE WHEN count(agePct65up) >= 2 THEN stddev_samp(agePct65up) END AS sd, quantile_disc(agePct65up, 0.5) AS median,
    CASE WHEN regr_sxx(ViolentCrimesPerPop, agePct65up) > 0 AND regr_syy(ViolentCrimesPerPop, agePct65up) > 0 THEN regr_sxy(ViolentCrimesPerPop, agePct65up) / sqrt(regr_sxx(ViolentCrimesPerPop, agePct65up) * regr_syy(ViolentCrimesPerPop, agePct65up)) END AS corr_target
  FROM c
UNION ALL
  SELECT 'pctUrban' AS measure, count(pctUrban) AS n, count(*) - count(pctUrban) AS n_missing, min(pctUrban) AS min, max(pctUrban) AS max,
    avg(pctUrban) AS mean, CASE WHEN count(pctUrban) >= 2 THEN stddev_samp(pctUrban) END AS sd, quantile_disc(pctUrban, 0.5) AS median,
    CASE WHEN regr_sxx(ViolentCrimesPerPop, pctUrban) > 0 AND regr_syy(ViolentCrimesPerPop, pctUrban) > 0 THEN regr_sxy(ViolentCrimesPerPop, pctUrban) / sqrt(regr_sxx(ViolentCrimesPerPop, pctUrban) * regr_syy(ViolentCrimesPerPop, pctUrban)) END AS corr_target
  FROM c
UNION ALL
  SELECT 'medIncome' AS measure, count(medIncome) AS n, count(*) - count(medIncome) AS n_missing, min(medIncome) AS min, max(medIncome) AS max,
    avg(medIncome) AS mean, CASE WHEN count(medIncome) >= 2 THEN stddev_samp(medIncome) END AS sd, quantile_disc(medIncome, 0.5) AS median,
    CASE WHEN regr_sxx(ViolentCrimesPerPop, medIncome) > 0 AND regr_syy(ViolentCrimesPerPop, medIncome) > 0 THEN regr_sxy(ViolentCrimesPerPop, medIncome) / sqrt(regr_sxx(ViolentCrimesPerPop, medIncome) * regr_syy(ViolentCrimesPerPop, medIncome)) END AS corr_target
  FROM c
UNION ALL
  SELECT 'pctWWage' AS measure, count(pctWWage) AS n, count(*) - count(pctWWage) AS n_missing, min(pctWWage) AS min, max(pctWWage) AS max,
    avg(pctWWage) AS mean, CASE WHEN count(pctWWage) >= 2 THEN stddev_samp(pctWWage) END AS sd, quantile_disc(pctWWage, 0.5) AS median,
    CASE WHEN regr_sxx(ViolentCrimesPerPop, pctWWage) > 0 AND regr_syy(ViolentCrimesPerPop, pctWWage) > 0 THEN regr_sxy(ViolentCrimesPerPop, pctWWage) / sqrt(regr_sxx(ViolentCrimesPerPop, pctWWage) * regr_syy(ViolentCrimesPerPop, pctWWage)) END AS corr_target
  FROM c
UNION ALL
  SELECT 'medFamInc' AS measure, count(medFamInc) AS n, count(*) - count(medFamInc) AS n_missing, min(medFamInc) AS min, max(medFamInc) AS max,
    avg(medFamInc) AS mean, CASE WHEN count(medFamInc) >= 2 THEN stddev_samp(medFamInc) END AS sd, quantile_disc(medFamInc, 0.5) AS median,
    CASE WHEN regr_sxx(ViolentCrimesPerPop, medFamInc) > 0 AND regr_syy(ViolentCrimesPerPop, medFamInc) > 0 THEN regr_sxy(ViolentCrimesPerPop, medFamInc) / sqrt(regr_sxx(ViolentCrimesPerPop, medFamInc) * regr_syy(ViolentCrimesPerPop, medFamInc)) END AS corr_target
  FROM c
UNION ALL
  SELECT 'perCapInc' AS measure, count(perCapInc) AS n, count(*) - count(perCapInc) AS n_missing, min(perCapInc) AS min, max(perCapInc) AS max,
    avg(perCapInc) AS mean, CASE WHEN count(perCapInc) >= 2 THEN stddev_samp(perCapInc) END AS sd, quantile_disc(perCapInc, 0.5) AS median,
    CASE WHEN regr_sxx(ViolentCrimesPerPop, perCapInc) > 0 AND regr_syy(ViolentCrimesPerPop, perCapInc) > 0 THEN regr_sxy(ViolentCrimesPerPop, perCapInc) / sqrt(regr_sxx(ViolentCrimesPerPop, perCapInc) * regr_syy(ViolentCrimesPerPop, perCapInc)) END AS corr_target
  FROM c
UNION ALL
  SELECT 'PctUnemployed' AS measure, count(PctUnemployed) AS n, count(*) - count(PctUnemployed) AS n_missing, min(PctUnemployed) AS min, max(PctUnemployed) AS max,
    avg(PctUnemployed) AS mean, CASE WHEN count(PctUnemployed) >= 2 THEN stddev_samp(PctUnemployed) END AS sd, quantile_disc(PctUnemployed, 0.5) AS median,
    CASE WHEN regr_sxx(ViolentCrimesPerPop, PctUnemployed) > 0 AND regr_syy(ViolentCrimesPerPop, PctUnemployed) > 0 THEN regr_sxy(ViolentCrimesPerPop, PctUnemployed) / sqrt(regr_sxx(ViolentCrimesPerPop, PctUnemployed) * regr_syy(ViolentCrimesPerPop, PctUnemployed)) END AS corr_target
  FROM c
UNION ALL
  SELECT 'PctPolicWhite' AS measure, count(PctPolicWhite) AS n, count(*) - count(PctPolicWhite) AS n_missing, min(PctPolicWhite) AS min, max(PctPolicWhite) AS max,
    avg(PctPolicWhite) AS mean, CASE WHEN count(PctPolicWhite) >= 2 THEN stddev_samp(PctPolicWhite) END AS sd, quantile_disc(PctPolicWhite, 0.5) AS median,
    CASE WHEN regr_sxx(ViolentCrimesPerPop, PctPolicWhite) > 0 AND regr_syy(ViolentCrimesPerPop, PctPolicWhite) > 0 THEN regr_sxy(ViolentCrimesPerPop, PctPolicWhite) / sqrt(regr_sxx(ViolentCrimesPerPop, PctPolicWhite) * regr_syy(ViolentCrimesPerPop, PctPolicWhite)) END AS corr_target
  FROM c
UNION ALL
  SELECT 'PolicOperBudg' AS measure, count(PolicOperBudg) AS n, count(*) - count(PolicOperBudg) AS n_missing, min(PolicOperBudg) AS min, max(PolicOperBudg) AS max,
    avg(PolicOperBudg) AS mean, CASE WHEN count(PolicOperBudg) >= 2 THEN stddev_samp(PolicOperBudg) END AS sd, quantile_disc(PolicOperBudg, 0.5) AS median,
    CASE WHEN regr_sxx(ViolentCrimesPerPop, PolicOperBudg) > 0 AND regr_syy(ViolentCrimesPerPop, PolicOperBudg) > 0 THEN regr_sxy(ViolentCrimesPerPop, PolicOperBudg) / sqrt(regr_sxx(ViolentCrimesPerPop, PolicOperBudg) * regr_syy(ViolentCrimesPerPop, PolicOperBudg)) END AS corr_target
  FROM c
UNION ALL
  SELECT 'PolicPerPop' AS measure, count(PolicPerPop) AS n, count(*) - count(PolicPerPop) AS n_missing, min(PolicPerPop) AS min, max(PolicPerPop) AS max,
    avg(PolicPerPop) AS mean, CASE WHEN count(PolicPerPop) >= 2 THEN stddev_samp(PolicPerPop) END AS sd, quantile_disc(PolicPerPop, 0.5) AS median,
    CASE WHEN regr_sxx(ViolentCrimesPerPop, PolicPerPop) > 0 AND regr_syy(ViolentCrimesPerPop, PolicPerPop) > 0 THEN regr_sxy(ViolentCrimesPerPop, PolicPerPop) / sqrt(regr_sxx(ViolentCrimesPerPop, PolicPerPop) * regr_syy(ViolentCrimesPerPop, PolicPerPop)) END AS corr_target
  FROM c
UNION ALL
  SELECT 'LemasPctOfficDrugUn' AS measure, count(LemasPctOfficDrugUn) AS n, count(*) - count(LemasPctOfficDrugUn) AS n_missing, min(LemasPctOfficDrugUn) AS min, max(LemasPctOfficDrugUn) AS max,
    avg(LemasPctOfficDrugUn) AS mean, CASE WHEN count(LemasPctOfficDrugUn) >= 2 THEN stddev_samp(LemasPctOfficDrugUn) END AS sd, quantile_disc(LemasPctOfficDrugUn, 0.5) AS median,
    CASE WHEN regr_sxx(ViolentCrimesPerPop, LemasPctOfficDrugUn) > 0 AND regr_syy(ViolentCrimesPerPop, LemasPctOfficDrugUn) > 0 THEN regr_sxy(ViolentCrimesPerPop, LemasPctOfficDrugUn) / sqrt(regr_sxx(ViolentCrimesPerPop, LemasPctOfficDrugUn) * regr_syy(ViolentCrimesPerPop, LemasPctOfficDrugUn)) END AS corr_target
  FROM c
UNION ALL
  SELECT 'ViolentCrimesPerPop' AS measure, count(ViolentCrimesPerPop) AS n, count(*) - count(ViolentCrimesPerPop) AS n_missing, min(ViolentCrimesPerPop) AS min, max(ViolentCrimesPerPop) AS max,
    avg(ViolentCrimesPerPop) AS mean, CASE WHEN count(ViolentCrimesPerPop) >= 2 THEN stddev_samp(ViolentCrimesPerPop) END AS sd, quantile_disc(ViolentCrimesPerPop, 0.5) AS median,
    CASE WHEN count(ViolentCrimesPerPop) > 0 THEN 1.0 END AS corr_target
  FROM c
