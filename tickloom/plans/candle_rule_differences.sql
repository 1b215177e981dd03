-- Buckets where the inward-snapped and floored session rules give different candles.
WITH l AS (
  SELECT src_file, line_no, line, regexp_replace(line, '\r$', '') AS txt FROM tick_lines
), s AS (
  SELECT *, string_split(txt, ',') AS f,
         (CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END) LIKE '#%' AS header
  FROM l
), p AS (
  SELECT *, len(f) AS nf, f[1] AS symbol, f[3] AS moment, substr(f[3], 1, 8) AS day,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS deal_id,
         CASE WHEN isfinite(TRY_CAST(f[5] AS DOUBLE)) THEN TRY_CAST(f[5] AS DOUBLE) END AS price,
         CASE WHEN regexp_full_match(f[3], '[0-9]{17}') THEN
           epoch_ms(try_strptime(substr(f[3], 1, 14), '%Y%m%d%H%M%S')) + TRY_CAST(substr(f[3], 15, 3) AS BIGINT) END AS ts
  FROM s
), d AS (
  SELECT *, ts % 86400000 AS tod FROM p
  WHERE NOT header AND nf >= 5 AND ts IS NOT NULL AND deal_id IS NOT NULL AND price IS NOT NULL
),
a AS (SELECT symbol, strftime(epoch_ms(ts - tod % 300000), '%Y%m%d%H%M%S%g') AS moment,
       arg_min(price, (deal_id, ts, price)) AS "open", max(price) AS high, min(price) AS low,
       arg_max(price, (deal_id, ts, price)) AS "close"
FROM d WHERE tod BETWEEN 36000000 AND 64500000 GROUP BY symbol, ts - tod % 300000),
b AS (SELECT symbol, strftime(epoch_ms(ts - tod % 300000), '%Y%m%d%H%M%S%g') AS moment,
       arg_min(price, (deal_id, ts, price)) AS "open", max(price) AS high, min(price) AS low,
       arg_max(price, (deal_id, ts, price)) AS "close"
FROM d WHERE tod BETWEEN 36000000 AND 64800000 GROUP BY symbol, ts - tod % 300000)
SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.moment, b.moment) AS moment,
       a.symbol IS NOT NULL AS in_a, b.symbol IS NOT NULL AS in_b,
       CASE WHEN a.symbol IS NOT NULL AND b.symbol IS NOT NULL THEN a."open" = b."open" END AS same_open,
       CASE WHEN a.symbol IS NOT NULL AND b.symbol IS NOT NULL THEN a."close" = b."close" END AS same_close
FROM a FULL JOIN b ON a.symbol = b.symbol AND a.moment = b.moment
WHERE a.symbol IS NULL OR b.symbol IS NULL OR a."open" <> b."open" OR a.high <> b.high
   OR a.low <> b.low OR a."close" <> b."close"
