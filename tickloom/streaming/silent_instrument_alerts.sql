-- The first deal of another instrument, by number, at least half an hour after a last moment that still stands.
WITH v AS (
  SELECT DISTINCT symbol, moment, deal_id,
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS t
  FROM ticks WHERE regexp_full_match(moment, '[0-9]{17}')
), d AS (SELECT * FROM v WHERE t IS NOT NULL),
m AS (SELECT *, coalesce(max(t) OVER (PARTITION BY symbol ORDER BY deal_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS before
      FROM d),
l AS (SELECT *, coalesce(lead(deal_id) OVER (PARTITION BY symbol ORDER BY deal_id), 9223372036854775807) AS until
      FROM m WHERE t > before)
SELECT l.symbol, l.moment AS last_moment, min(d.deal_id) AS alert_deal_id
FROM l JOIN d ON d.deal_id > l.deal_id AND d.deal_id < l.until AND d.t >= l.t + 1800000 AND d.t // 86400000 = l.t // 86400000
              AND d.symbol <> l.symbol
GROUP BY ALL
