-- Each broker report with its exchange deal, which is at most ten minutes older.
WITH f AS (
  SELECT DISTINCT fill_id, deal_id, price, volume,
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS t
  FROM broker_fills WHERE regexp_full_match(moment, '[0-9]{17}')
), d AS (
  SELECT DISTINCT deal_id, price, volume,
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS t
  FROM ticks WHERE regexp_full_match(moment, '[0-9]{17}')
)
SELECT fill_id, f.deal_id, d.t IS NOT NULL AS matched, f.t - d.t AS delay_ms,
       CASE WHEN d.t IS NOT NULL THEN f.price IS NOT DISTINCT FROM d.price END AS same_price,
       CASE WHEN d.t IS NOT NULL THEN f.volume IS NOT DISTINCT FROM d.volume END AS same_volume
FROM f LEFT JOIN d ON f.deal_id = d.deal_id AND f.t BETWEEN d.t AND d.t + 600000
WHERE f.t IS NOT NULL
