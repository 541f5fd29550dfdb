-- Per month, the stock code with the largest sales.
WITH sales AS ({{retail_cleaning}})
SELECT month, StockCode, sales FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY sales DESC NULLS LAST, StockCode ASC NULLS LAST) AS rn
  FROM (SELECT CAST(month(InvoiceDate) AS INTEGER) AS month, StockCode, CAST(sum(Sale) AS BIGINT) AS sales
        FROM sales GROUP BY 1, 2) g) r
WHERE rn = 1
