-- Days since the last purchase, purchases and sales per known customer.
WITH s AS ({{retail_cleaning}}), latest AS (SELECT max(InvoiceDate) AS d FROM s)
SELECT CustomerID, CAST(any_value(latest.d)::DATE - max(InvoiceDate)::DATE AS INTEGER) AS days_since_last,
       count(DISTINCT InvoiceNo) AS n_purchases, CAST(sum(Sale) AS BIGINT) AS total_sales
FROM s, latest WHERE NOT starts_with(InvoiceNo, 'C') AND CustomerID IS NOT NULL GROUP BY CustomerID
