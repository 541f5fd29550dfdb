-- Per month, the stock code with the largest net quantity.
WITH sales AS ({{retail_cleaning}})
SELECT month, StockCode, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY quantity DESC NULLS LAST, StockCode ASC NULLS LAST) AS rn
  FROM (SELECT CAST(month(InvoiceDate) AS INTEGER) AS month, StockCode, CAST(sum(Quantity) AS BIGINT) AS quantity
        FROM sales GROUP BY 1, 2) g) r
WHERE rn = 1
