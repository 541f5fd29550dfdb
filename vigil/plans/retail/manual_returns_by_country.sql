-- Twenty countries with the most returned manual lines.
WITH sales AS ({{retail_cleaning}})
SELECT Country, count(Sale) AS n_lines FROM sales
WHERE starts_with(StockCode, 'M') AND Quantity < 0 GROUP BY Country
ORDER BY n_lines DESC NULLS LAST, Country ASC NULLS LAST LIMIT 20
