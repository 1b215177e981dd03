-- Rows, distinct deals, priced and zero-price deals and time span per instrument and day.
WITH v AS (
  SELECT symbol, moment, deal_id, price, substr(moment, 1, 8) AS day
  FROM ticks
  WHERE regexp_full_match(moment, '[0-9]{17}')
    AND try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S') IS NOT NULL
)
SELECT day, symbol, count(*) AS "rows", count(DISTINCT deal_id) AS deals,
       count(DISTINCT deal_id) FILTER (WHERE price IS NOT NULL AND isfinite(price)) AS priced_deals,
       count(DISTINCT deal_id) FILTER (WHERE price = 0) AS zero_price_deals,
       min(moment) AS first_moment, max(moment) AS last_moment
FROM v GROUP BY day, symbol
