-- The five flags of the quality matrix with the largest n_i, ties by flag name.
SELECT flag, n_i FROM ({{aviation_quality_matrix}}) m
ORDER BY n_i DESC, flag ASC
LIMIT 5
