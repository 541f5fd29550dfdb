-- Pearson correlation of medFamInc with ViolentCrimesPerPop: complete pairs, their count, and NULL read as 0.
WITH c AS ({{communities_prepare}})
SELECT
  CASE WHEN regr_sxx(ViolentCrimesPerPop, medFamInc) > 0 AND regr_syy(ViolentCrimesPerPop, medFamInc) > 0 THEN regr_sxy(ViolentCrimesPerPop, medFamInc) / sqrt(regr_sxx(ViolentCrimesPerPop, medFamInc) * regr_syy(ViolentCrimesPerPop, medFamInc)) END AS r,
  count(*) FILTER (WHERE medFamInc IS NOT NULL AND ViolentCrimesPerPop IS NOT NULL) AS n_pairs,
  CASE WHEN regr_sxx(coalesce(ViolentCrimesPerPop, 0), coalesce(medFamInc, 0)) > 0 AND regr_syy(coalesce(ViolentCrimesPerPop, 0), coalesce(medFamInc, 0)) > 0
       THEN regr_sxy(coalesce(ViolentCrimesPerPop, 0), coalesce(medFamInc, 0)) / sqrt(regr_sxx(coalesce(ViolentCrimesPerPop, 0), coalesce(medFamInc, 0)) * regr_syy(coalesce(ViolentCrimesPerPop, 0), coalesce(medFamInc, 0))) END AS r_zero_filled
FROM c
