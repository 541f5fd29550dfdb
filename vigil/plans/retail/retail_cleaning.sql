-- Typed invoice lines with each line's sale value.
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
  CAST(ceil(UnitPrice * CAST(abs(Quantity) AS DECIMAL(10, 0))) AS BIGINT) AS Sale
FROM (
  SELECT upper(InvoiceNo) AS InvoiceNo,
    CASE WHEN starts_with(StockCode, 'gift_0001') THEN 'gift_0001' ELSE StockCode END AS StockCode,
    Description,
    CASE WHEN regexp_matches(trim(Quantity), '^-?[0-9]+$') THEN TRY_CAST(trim(Quantity) AS INTEGER) END AS Quantity,
    CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$')
         THEN CAST(try(make_timestamp(
           CAST(regexp_extract(InvoiceDate, '^([0-9]+)/([0-9]+)/([0-9]+) ([0-9]+):([0-9]+)$', 3) AS BIGINT),
           CAST(regexp_extract(InvoiceDate, '^([0-9]+)/([0-9]+)/([0-9]+) ([0-9]+):([0-9]+)$', 2) AS BIGINT),
           CAST(regexp_extract(InvoiceDate, '^([0-9]+)/([0-9]+)/([0-9]+) ([0-9]+):([0-9]+)$', 1) AS BIGINT),
           CAST(regexp_extract(InvoiceDate, '^([0-9]+)/([0-9]+)/([0-9]+) ([0-9]+):([0-9]+)$', 4) AS BIGINT),
           CAST(regexp_extract(InvoiceDate, '^([0-9]+)/([0-9]+)/([0-9]+) ([0-9]+):([0-9]+)$', 5) AS BIGINT),
           0)) AS TIMESTAMP) END AS InvoiceDate,
    CASE WHEN p < 0 THEN CAST(0 AS DECIMAL(18, 4)) ELSE p END AS UnitPrice,
    CustomerID, Country
  FROM (
    SELECT *,
      CASE WHEN regexp_matches(trim(replace(UnitPrice, ',', '.')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
           THEN TRY_CAST(trim(replace(UnitPrice, ',', '.')) AS DECIMAL(18, 4)) END AS p
    FROM retail) r
) typed
