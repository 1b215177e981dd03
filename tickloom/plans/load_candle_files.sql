-- Candle rows kept once per (symbol, moment), with their day and millisecond of day.
SELECT DISTINCT symbol, moment, "open", high, low, "close", substr(moment, 1, 8) AS ts_day,
       CAST(substr(moment, 9, 2) AS BIGINT) * 3600000 + CAST(substr(moment, 11, 2) AS BIGINT) * 60000
         + CAST(substr(moment, 13, 2) AS BIGINT) * 1000 + CAST(substr(moment, 15, 3) AS BIGINT) AS ms_of_day
FROM candle_bars
