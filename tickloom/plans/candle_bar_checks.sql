-- Audit of the candle files: one row per (symbol, moment, failed check).
WITH b AS (
  SELECT *, CASE WHEN regexp_full_match(moment, '[0-9]{17}') THEN
              epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
                + TRY_CAST(substr(moment, 15, 3) AS BIGINT) END AS t
  FROM candle_bars
), g AS (
  SELECT symbol, moment, count(*) AS n,
         count(*) FILTER (WHERE t IS NULL) AS bad_moment,
         count(*) FILTER (WHERE t IS NOT NULL AND t % 5000 <> 0) AS off_grid,
         count(*) FILTER (WHERE low > least("open", "close") OR high < greatest("open", "close") OR low > high) AS ohlc_order,
         count(*) FILTER (WHERE "open" <= 0 OR high <= 0 OR low <= 0 OR "close" <= 0) AS non_positive
  FROM b GROUP BY 1, 2
)
SELECT symbol, moment, 'bad_moment' AS "check", bad_moment AS "rows" FROM g WHERE bad_moment > 0
UNION ALL SELECT symbol, moment, 'off_grid', off_grid FROM g WHERE off_grid > 0
UNION ALL SELECT symbol, moment, 'ohlc_order', ohlc_order FROM g WHERE ohlc_order > 0
UNION ALL SELECT symbol, moment, 'non_positive', non_positive FROM g WHERE non_positive > 0
UNION ALL SELECT symbol, moment, 'repeated', n FROM g WHERE n > 1
