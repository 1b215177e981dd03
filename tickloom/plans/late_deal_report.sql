-- Deals reported with a moment earlier than a lower-numbered deal of the same instrument.
WITH v AS (
  SELECT DISTINCT symbol, moment, deal_id,
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS ts
  FROM ticks WHERE regexp_full_match(moment, '[0-9]{17}')
), d AS (
  SELECT *, max(ts) OVER (PARTITION BY symbol ORDER BY deal_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM v WHERE ts IS NOT NULL
)
SELECT substr(moment, 1, 8) AS day, symbol, count(*) AS deals,
       count(*) FILTER (WHERE pm > ts) AS late,
       max(pm - ts) FILTER (WHERE pm > ts) AS max_delay_ms
FROM d GROUP BY 1, 2
