-- Pearson correlation of ViolentCrimesPerPop with PolicOperBudg: complete pairs, their count, and NULL read as 0.
WITH c AS ({{communities_prepare}})
SELECT
  CASE WHEN regr_sxx(PolicOperBudg, ViolentCrimesPerPop) > 0 AND regr_syy(PolicOperBudg, ViolentCrimesPerPop) > 0 THEN regr_sxy(PolicOperBudg, ViolentCrimesPerPop) / sqrt(regr_sxx(PolicOperBudg, ViolentCrimesPerPop) * regr_syy(PolicOperBudg, ViolentCrimesPerPop)) END AS r,
  count(*) FILTER (WHERE ViolentCrimesPerPop IS NOT NULL AND PolicOperBudg IS NOT NULL) AS n_pairs,
  CASE WHEN regr_sxx(coalesce(PolicOperBudg, 0), coalesce(ViolentCrimesPerPop, 0)) > 0 AND regr_syy(coalesce(PolicOperBudg, 0), coalesce(ViolentCrimesPerPop, 0)) > 0
       THEN regr_sxy(coalesce(PolicOperBudg, 0), coalesce(ViolentCrimesPerPop, 0)) / sqrt(regr_sxx(coalesce(PolicOperBudg, 0), coalesce(ViolentCrimesPerPop, 0)) * regr_syy(coalesce(PolicOperBudg, 0), coalesce(ViolentCrimesPerPop, 0))) END AS r_zero_filled
FROM c
