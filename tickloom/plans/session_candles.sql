-- Five-minute candles for the half-open 10:00-18:00 session, written in DuckDB SQL.
WITH v AS (
  SELECT symbol, deal_id, price,
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS ts
  FROM ticks
  WHERE regexp_full_match(moment, '[0-9]{17}') AND price IS NOT NULL AND isfinite(price)
)
SELECT symbol,
       strftime(epoch_ms(ts - ts % 300000), '%Y%m%d%H%M%S%g') AS moment,
       arg_min(price, deal_id) AS "open", max(price) AS high, min(price) AS low,
       arg_max(price, deal_id) AS "close"
FROM v
WHERE ts IS NOT NULL AND ts % 86400000 >= 36000000 AND ts % 86400000 < 64800000
GROUP BY symbol, ts - ts % 300000
