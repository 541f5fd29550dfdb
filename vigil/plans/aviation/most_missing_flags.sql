-- The five flags of the quality matrix with the largest n_m, ties by flag name.
SELECT flag, n_m FROM ({{aviation_quality_matrix}}) m
ORDER BY n_m DESC, flag ASC
LIMIT 5
