-- Raw invoice lines with one quality flag per column.
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
  CASE WHEN length(InvoiceNo) <> 6 AND NOT contains(InvoiceNo, 'C') THEN 'F'
       WHEN InvoiceNo IS NULL OR InvoiceNo = '' THEN 'M'
       WHEN regexp_matches(InvoiceNo, '[A-Za-z]') THEN 'A' END AS qa_InvoiceNo,
  CASE WHEN length(StockCode) <> 5 THEN 'F'
       WHEN StockCode IS NULL OR StockCode = '' THEN 'M'
       WHEN regexp_matches(StockCode, '[A-Za-z]') THEN 'A' END AS qa_StockCode,
  CASE WHEN Quantity IS NULL OR Quantity = '' THEN 'M' END AS qa_Quantity,
  CASE WHEN InvoiceDate IS NULL OR InvoiceDate = '' THEN 'M' END AS qa_InvoiceDate,
  CASE WHEN UnitPrice IS NULL OR UnitPrice = '' THEN 'M' END AS qa_UnitPrice,
  CASE WHEN CustomerID IS NULL OR CustomerID = '' THEN 'M'
       WHEN regexp_matches(CustomerID, '[A-Za-z]') THEN 'A'
       WHEN length(CustomerID) <> 5 THEN 'F' END AS qa_CustomerID,
  CASE WHEN Country IS NULL OR Country = '' THEN 'M'
       WHEN regexp_matches(Country, '[0-9]') THEN 'A' END AS qa_Country
FROM retail
