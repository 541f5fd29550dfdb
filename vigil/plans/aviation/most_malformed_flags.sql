-- The five flags of the quality matrix with the largest n_f, ties by flag name.
SELECT flag, n_f FROM ({{aviation_quality_matrix}}) m
ORDER BY n_f DESC, flag ASC
LIMIT 5
