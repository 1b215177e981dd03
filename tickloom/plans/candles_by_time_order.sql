-- Session candles with open and close by deal time, flagged where deal-number order disagrees.
WITH v AS (
  SELECT symbol, moment, deal_id, price, substr(moment, 1, 8) AS day,
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS ts
  FROM ticks
  WHERE regexp_full_match(moment, '[0-9]{17}') AND price IS NOT NULL AND isfinite(price)
), p AS (SELECT *, ts % 86400000 AS tod FROM v WHERE ts IS NOT NULL)
SELECT symbol, strftime(epoch_ms(ts - ts % 300000), '%Y%m%d%H%M%S%g') AS moment,
       arg_min(price, (ts, deal_id)) AS "open", max(price) AS high, min(price) AS low,
       arg_max(price, (ts, deal_id)) AS "close",
       (arg_min(price, (ts, deal_id)) <> arg_min(price, deal_id)
        OR arg_max(price, (ts, deal_id)) <> arg_max(price, deal_id)) AS differs
FROM p WHERE tod >= 36000000 AND tod < 64800000
GROUP BY symbol, ts - ts % 300000
