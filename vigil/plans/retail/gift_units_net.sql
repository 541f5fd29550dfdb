-- Net units of all gift-voucher codes from the raw lines.
SELECT CAST(sum(CASE WHEN regexp_matches(trim(Quantity), '^-?[0-9]+$') THEN TRY_CAST(trim(Quantity) AS BIGINT) END) AS BIGINT) AS total_quantity
FROM retail WHERE contains(StockCode, 'gift')
