-- Pearson correlation of population with ViolentCrimesPerPop: complete pairs, their count, and NULL read as 0.
WITH c AS ({{communities_prepare}})
SELECT
  CASE WHEN regr_sxx(ViolentCrimesPerPop, population) > 0 AND regr_syy(ViolentCrimesPerPop, population) > 0 THEN regr_sxy(ViolentCrimesPerPop, population) / sqrt(regr_sxx(ViolentCrimesPerPop, population) * regr_syy(ViolentCrimesPerPop, population)) END AS r,
  count(*) FILTER (WHERE population IS NOT NULL AND ViolentCrimesPerPop IS NOT NULL) AS n_pairs,
  CASE WHEN regr_sxx(coalesce(ViolentCrimesPerPop, 0), coalesce(population, 0)) > 0 AND regr_syy(coalesce(ViolentCrimesPerPop, 0), coalesce(population, 0)) > 0
       THEN regr_sxy(coalesce(ViolentCrimesPerPop, 0), coalesce(population, 0)) / sqrt(regr_sxx(coalesce(ViolentCrimesPerPop, 0), coalesce(population, 0)) * regr_syy(coalesce(ViolentCrimesPerPop, 0), coalesce(population, 0))) END AS r_zero_filled
FROM c
