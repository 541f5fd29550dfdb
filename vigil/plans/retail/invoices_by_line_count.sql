-- Twenty non-cancelled invoices with the most priced lines.
WITH sales AS ({{retail_cleaning}})
SELECT InvoiceNo, count(UnitPrice) AS n_lines FROM sales
WHERE InvoiceNo IS NOT NULL AND NOT starts_with(InvoiceNo, 'C') GROUP BY InvoiceNo
ORDER BY n_lines DESC NULLS LAST, InvoiceNo ASC NULLS LAST LIMIT 20
