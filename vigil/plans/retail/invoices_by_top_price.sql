-- Twenty non-cancelled invoices with the highest unit price.
WITH sales AS ({{retail_cleaning}})
SELECT InvoiceNo, max(UnitPrice) AS max_price FROM sales
WHERE InvoiceNo IS NOT NULL AND NOT starts_with(InvoiceNo, 'C') GROUP BY InvoiceNo
ORDER BY max_price DESC NULLS LAST, InvoiceNo ASC NULLS LAST LIMIT 20
