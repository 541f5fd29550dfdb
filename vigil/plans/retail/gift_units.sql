-- Units sold per gift-voucher stock code.
WITH sales AS ({{retail_cleaning}})
SELECT StockCode, CAST(sum(Quantity) AS BIGINT) AS units
FROM sales WHERE contains(StockCode, 'gift') AND Quantity > 0 GROUP BY StockCode
