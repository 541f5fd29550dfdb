-- Twenty known customers with the most priced, non-cancelled lines.
WITH sales AS ({{retail_cleaning}})
SELECT CustomerID, count(UnitPrice) AS n_lines FROM sales
WHERE InvoiceNo IS NOT NULL AND NOT starts_with(InvoiceNo, 'C') AND CustomerID IS NOT NULL GROUP BY CustomerID
ORDER BY n_lines DESC NULLS LAST, CustomerID ASC NULLS LAST LIMIT 20
