-- Units sold per gift-voucher code and month.
WITH sales AS ({{retail_cleaning}})
SELECT StockCode, CAST(month(InvoiceDate) AS INTEGER) AS month, CAST(sum(Quantity) AS BIGINT) AS units
FROM sales WHERE contains(StockCode, 'gift') AND Quantity > 0 GROUP BY 1, 2
ORDER BY month DESC NULLS LAST, StockCode ASC NULLS LAST
