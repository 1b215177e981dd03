-- Daily open, high, low, close and candle count per instrument from the candle files.
WITH b AS (SELECT DISTINCT * FROM candle_bars)
SELECT substr(moment, 1, 8) AS day, symbol, arg_min("open", moment) AS "open", max(high) AS high,
       min(low) AS low, arg_max("close", moment) AS "close", count(DISTINCT moment) AS candles
FROM b GROUP BY 1, 2
