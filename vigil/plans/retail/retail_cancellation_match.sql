-- Each cancelled line with the purchase it reverses.
WITH s AS ({{retail_cleaning}}),
c AS (SELECT row_number() OVER () AS line, * FROM s WHERE starts_with(InvoiceNo, 'C')),
p AS (SELECT * FROM s WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0)
SELECT c.InvoiceNo, c.StockCode, c.CustomerID, c.InvoiceDate, c.Quantity, p.InvoiceNo AS purchase_no,
       p.InvoiceDate AS purchase_date
FROM c LEFT JOIN p ON p.CustomerID = c.CustomerID AND p.StockCode = c.StockCode AND p.InvoiceDate <= c.InvoiceDate
                  AND p.Quantity >= abs(c.Quantity)
QUALIFY row_number() OVER (PARTITION BY c.line ORDER BY p.InvoiceDate DESC, p.InvoiceNo) = 1
