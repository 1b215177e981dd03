-- Last price by deal number per width, symbol and bucket from midnight.
WITH v AS (
  SELECT symbol, moment, deal_id, price, substr(moment, 1, 8) AS day,
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS ts
  FROM ticks
  WHERE regexp_full_match(moment, '[0-9]{17}') AND price IS NOT NULL AND isfinite(price)
), p AS (SELECT *, ts % 86400000 AS tod FROM v WHERE ts IS NOT NULL)
SELECT CAST(w / 1000 AS INTEGER) AS width_s, symbol,
       strftime(epoch_ms(ts - tod % w), '%Y%m%d%H%M%S%g') AS moment,
       arg_max(price, deal_id) AS "close", max(deal_id) AS last_deal_id
FROM p, (VALUES (5000::BIGINT), (60000), (300000), (3600000)) AS ws(w)
GROUP BY w, symbol, ts - tod % w
