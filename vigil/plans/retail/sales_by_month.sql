-- Sales per month, largest first.
WITH sales AS ({{retail_cleaning}})
SELECT CAST(month(InvoiceDate) AS INTEGER) AS month, CAST(sum(Sale) AS BIGINT) AS sales FROM sales GROUP BY 1
ORDER BY sales DESC NULLS LAST, month ASC NULLS LAST
