-- Pearson correlation of PctPolicWhite with PolicOperBudg: complete pairs, their count, and NULL read as 0.
WITH c AS ({{communities_prepare}})
SELECT
  CASE WHEN regr_sxx(PolicOperBudg, PctPolicWhite) > 0 AND regr_syy(PolicOperBudg, PctPolicWhite) > 0 THEN regr_sxy(PolicOperBudg, PctPolicWhite) / sqrt(regr_sxx(PolicOperBudg, PctPolicWhite) * regr_syy(PolicOperBudg, PctPolicWhite)) END AS r,
  count(*) FILTER (WHERE PctPolicWhite IS NOT NULL AND PolicOperBudg IS NOT NULL) AS n_pairs,
  CASE WHEN regr_sxx(coalesce(PolicOperBudg, 0), coalesce(PctPolicWhite, 0)) > 0 AND regr_syy(coalesce(PolicOperBudg, 0), coalesce(PctPolicWhite, 0)) > 0
       THEN regr_sxy(coalesce(PolicOperBudg, 0), coalesce(PctPolicWhite, 0)) / sqrt(regr_sxx(coalesce(PolicOperBudg, 0), coalesce(PctPolicWhite, 0)) * regr_syy(coalesce(PolicOperBudg, 0), coalesce(PctPolicWhite, 0))) END AS r_zero_filled
FROM c
