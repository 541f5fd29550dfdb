-- Lines and sales per (year, month) of the invoice date.
WITH sales AS ({{retail_cleaning}})
SELECT CAST(year(InvoiceDate) AS INTEGER) AS year, CAST(month(InvoiceDate) AS INTEGER) AS month,
  count(*) AS n_lines, CAST(sum(Sale) AS BIGINT) AS sales
FROM sales GROUP BY 1, 2
