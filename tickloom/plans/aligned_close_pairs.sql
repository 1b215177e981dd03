-- Closes of every instrument pair at each session moment both have.
WITH b AS (
  SELECT DISTINCT symbol, moment, "open", high, low, "close",
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS t
  FROM candle_bars WHERE regexp_full_match(moment, '[0-9]{17}')
), v AS (SELECT *, t % 86400000 AS tod FROM b WHERE t IS NOT NULL)
SELECT x.symbol AS symbol1, y.symbol AS symbol2, x.moment, x."close" AS close1, y."close" AS close2
FROM v x JOIN v y ON x.t = y.t AND x.symbol < y.symbol WHERE x.tod >= 36000000 AND x.tod < 64800000
