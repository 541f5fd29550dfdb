-- Customers who buy again, by month of their first purchase.
WITH s AS (
  SELECT DISTINCT CustomerID, date_trunc('month', InvoiceDate)::DATE AS m FROM ({{retail_cleaning}})
  WHERE NOT starts_with(InvoiceNo, 'C') AND CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL),
f AS (SELECT CustomerID, min(m) AS first_month FROM s GROUP BY CustomerID),
size AS (SELECT first_month, count(*) AS everyone FROM f GROUP BY first_month)
SELECT first_month, CAST(datediff('month', first_month, m) AS INTEGER) AS months_later, count(*) AS n_customers,
       count(*) / any_value(everyone) AS share
FROM s JOIN f USING (CustomerID) JOIN size USING (first_month) GROUP BY first_month, months_later
