-- Written candle lines: symbol, bucket start and the comma-separated candle.
WITH v AS (
  SELECT symbol, deal_id, price,
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS ts
  FROM ticks
  WHERE regexp_full_match(moment, '[0-9]{17}') AND price IS NOT NULL AND isfinite(price)
), c AS (
  SELECT symbol, strftime(epoch_ms(ts - ts % 300000), '%Y%m%d%H%M%S%g') AS moment,
         arg_min(price, deal_id) AS o, max(price) AS h, min(price) AS l, arg_max(price, deal_id) AS c
  FROM v WHERE ts IS NOT NULL AND ts % 86400000 >= 36000000 AND ts % 86400000 < 64800000
  GROUP BY symbol, ts - ts % 300000
)
SELECT symbol, moment, concat_ws(',', symbol, moment, CAST(o AS VARCHAR), CAST(h AS VARCHAR), CAST(l AS VARCHAR), CAST(c AS VARCHAR)) AS line
FROM c
