-- Twenty stock codes with the largest net quantity.
WITH sales AS ({{retail_cleaning}})
SELECT StockCode, CAST(sum(Quantity) AS BIGINT) AS quantity FROM sales GROUP BY StockCode
ORDER BY quantity DESC NULLS LAST, StockCode ASC NULLS LAST LIMIT 20
