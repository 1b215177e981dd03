-- Candles at 1, 5, 15 and 60 minutes over 10:00-18:45.
WITH v AS (
  SELECT symbol, moment, deal_id, price, substr(moment, 1, 8) AS day,
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS ts
  FROM ticks
  WHERE regexp_full_match(moment, '[0-9]{17}') AND price IS NOT NULL AND isfinite(price)
), p AS (SELECT *, ts % 86400000 AS tod FROM v WHERE ts IS NOT NULL)
SELECT w AS width_ms, symbol, strftime(epoch_ms(ts - tod % w), '%Y%m%d%H%M%S%g') AS moment,
       arg_min(price, deal_id) AS "open", max(price) AS high, min(price) AS low,
       arg_max(price, deal_id) AS "close", count(DISTINCT deal_id) AS deals
FROM p, (VALUES (60000::BIGINT), (300000), (900000), (3600000)) AS ws(w)
WHERE tod >= 36000000 AND tod < 67500000
GROUP BY w, symbol, ts - tod % w
