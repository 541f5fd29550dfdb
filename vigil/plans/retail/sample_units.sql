-- Units shipped as samples.
WITH sales AS ({{retail_cleaning}})
SELECT StockCode, CAST(sum(Quantity) AS BIGINT) AS units
FROM sales WHERE StockCode = 'S' AND Quantity > 0 GROUP BY StockCode
