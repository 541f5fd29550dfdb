-- Twenty hours of the day with the largest sales.
WITH sales AS ({{retail_cleaning}})
SELECT CAST(hour(InvoiceDate) AS INTEGER) AS hour, CAST(sum(Sale) AS BIGINT) AS sales FROM sales GROUP BY 1
ORDER BY sales DESC NULLS LAST, hour ASC NULLS LAST LIMIT 20
