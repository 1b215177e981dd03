-- Runs of an instrument's deals with at most a minute from each to the next.
WITH v AS (
  SELECT DISTINCT symbol, moment, deal_id, volume,
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS t
  FROM ticks WHERE regexp_full_match(moment, '[0-9]{17}')
), g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY symbol ORDER BY t, deal_id) <= 60000 THEN 0 ELSE 1 END AS fresh
         FROM v WHERE t IS NOT NULL),
b AS (SELECT *, sum(fresh) OVER (PARTITION BY symbol ORDER BY t, deal_id) AS burst FROM g)
SELECT symbol, min(moment) AS first_moment, max(moment) AS last_moment, count(*) AS deals,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume
FROM b GROUP BY symbol, burst
