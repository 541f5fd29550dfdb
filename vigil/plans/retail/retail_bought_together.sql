-- Pairs of products in at least 2% of all baskets.
WITH s AS ({{retail_cleaning}}),
b AS (SELECT DISTINCT InvoiceNo, StockCode FROM s
      WHERE NOT starts_with(InvoiceNo, 'C') AND StockCode IS NOT NULL AND Quantity > 0),
n AS (SELECT StockCode, count(*) AS n FROM b GROUP BY ALL),
total AS (SELECT count(DISTINCT InvoiceNo) AS t FROM b),
pairs AS (SELECT x.StockCode AS code_a, y.StockCode AS code_b, count(*) AS n_baskets
          FROM b x JOIN b y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode < y.StockCode GROUP BY ALL)
SELECT code_a, code_b, n_baskets, n_baskets / a.n AS confidence_ab, n_baskets / c.n AS confidence_ba,
       n_baskets / a.n / (c.n / t) AS lift
FROM pairs JOIN n a ON a.StockCode = code_a JOIN n c ON c.StockCode = code_b, total
WHERE n_baskets * 100 >= 2 * t
