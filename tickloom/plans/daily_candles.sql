-- One candle per instrument and day, open and close by deal number.
WITH v AS (
  SELECT symbol, moment, deal_id, price, substr(moment, 1, 8) AS day,
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS ts
  FROM ticks
  WHERE regexp_full_match(moment, '[0-9]{17}') AND price IS NOT NULL AND isfinite(price)
), p AS (SELECT *, ts % 86400000 AS tod FROM v WHERE ts IS NOT NULL)
SELECT day, symbol, arg_min(price, deal_id) AS "open", max(price) AS high, min(price) AS low,
       arg_max(price, deal_id) AS "close", min(moment) AS first_moment, max(moment) AS last_moment
FROM p GROUP BY day, symbol
