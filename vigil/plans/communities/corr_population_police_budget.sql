-- Pearson correlation of population with PolicOperBudg: complete pairs, their count, and NULL read as 0.
WITH c AS ({{communities_prepare}})
SELECT
  CASE WHEN regr_sxx(PolicOperBudg, population) > 0 AND regr_syy(PolicOperBudg, population) > 0 THEN regr_sxy(PolicOperBudg, population) / sqrt(regr_sxx(PolicOperBudg, population) * regr_syy(PolicOperBudg, population)) END AS r,
  count(*) FILTER (WHERE population IS NOT NULL AND PolicOperBudg IS NOT NULL) AS n_pairs,
  CASE WHEN regr_sxx(coalesce(PolicOperBudg, 0), coalesce(population, 0)) > 0 AND regr_syy(coalesce(PolicOperBudg, 0), coalesce(population, 0)) > 0
       THEN regr_sxy(coalesce(PolicOperBudg, 0), coalesce(population, 0)) / sqrt(regr_sxx(coalesce(PolicOperBudg, 0), coalesce(population, 0)) * regr_syy(coalesce(PolicOperBudg, 0), coalesce(population, 0))) END AS r_zero_filled
FROM c
