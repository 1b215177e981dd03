-- Session coverage and longest gap of each instrument's candle series per day.
WITH b AS (
  SELECT DISTINCT symbol, moment, "open", high, low, "close",
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS t
  FROM candle_bars WHERE regexp_full_match(moment, '[0-9]{17}')
), v AS (SELECT *, t % 86400000 AS tod FROM b WHERE t IS NOT NULL),
d AS (SELECT DISTINCT symbol, substr(moment, 1, 8) AS day, moment, t FROM v WHERE tod >= 36000000 AND tod < 64800000),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY symbol, day ORDER BY t) AS gap FROM d)
SELECT day, symbol, count(*) AS candles, count(*) / 5760.0 AS coverage, min(moment) AS first_moment,
       max(moment) AS last_moment, max(gap) / 1000.0 AS max_gap_s
FROM g GROUP BY day, symbol
