-- Volume and turnover for every subset of day, board and instrument.
WITH v AS (
  SELECT DISTINCT substr(moment, 1, 8) AS day, board, symbol, deal_id, price, volume FROM ticks
  WHERE regexp_full_match(moment, '[0-9]{17}') AND try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S') IS NOT NULL
)
SELECT day, board, symbol, count(*) AS deals, CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume,
       coalesce(sum(price * volume) FILTER (WHERE isfinite(price)), 0) AS turnover
FROM v GROUP BY CUBE (day, board, symbol) HAVING count(*) > 0
