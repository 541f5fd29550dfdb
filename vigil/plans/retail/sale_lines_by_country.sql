-- Twenty countries with the most priced sale lines.
WITH sales AS ({{retail_cleaning}})
SELECT Country, count(Sale) AS n_lines FROM sales GROUP BY Country
ORDER BY n_lines DESC NULLS LAST, Country ASC NULLS LAST LIMIT 20
