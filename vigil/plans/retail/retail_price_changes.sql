-- Changes of each product's usual monthly price, with units sold in the runs of months around them.
WITH s AS (
  SELECT StockCode, date_trunc('month', InvoiceDate)::DATE AS m, InvoiceDate::DATE AS d, UnitPrice AS p, Quantity AS q
  FROM ({{retail_cleaning}})
  WHERE NOT starts_with(InvoiceNo, 'C') AND StockCode IS NOT NULL AND InvoiceDate IS NOT NULL AND Quantity > 0 AND UnitPrice > 0),
usual AS (
  SELECT StockCode, m, p, min(d) AS d FROM s GROUP BY StockCode, m, p
  QUALIFY row_number() OVER (PARTITION BY StockCode, m ORDER BY count(*) DESC, p) = 1),
months AS (
  SELECT *, lag(p) OVER w AS old, (SELECT sum(q) FROM s WHERE s.StockCode = usual.StockCode AND s.m = usual.m) AS units
  FROM usual WINDOW w AS (PARTITION BY StockCode ORDER BY m)),
changes AS (
  SELECT *, lag(m) OVER w AS since, lead(m) OVER w AS until
  FROM months WHERE old IS DISTINCT FROM p WINDOW w AS (PARTITION BY StockCode ORDER BY m))
SELECT StockCode, d AS change_date, old AS old_price, p AS new_price,
       (SELECT CAST(sum(units) AS BIGINT) FROM months b WHERE b.StockCode = c.StockCode AND b.m >= c.since AND b.m < c.m) AS units_before,
       (SELECT CAST(sum(units) AS BIGINT) FROM months b WHERE b.StockCode = c.StockCode AND b.m >= c.m
          AND b.m < coalesce(c.until, DATE '9999-01-01')) AS units_after
FROM changes c WHERE old IS NOT NULL
