-- Traded volume, turnover, average price, sides and open interest per day and instrument, each deal from its first line.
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
k AS (
  SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY src_file, line_no) AS rn,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS vol,
         CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END AS oi
  FROM d WHERE nf = 8
)
SELECT day, symbol, count(*) AS deals, coalesce(sum(vol), 0)::BIGINT AS volume, coalesce(sum(price * vol), 0) AS turnover,
       CASE WHEN sum(vol) <> 0 THEN sum(price * vol) / sum(vol) END AS vwap,
       coalesce(sum(vol) FILTER (f[8] = 'B'), 0)::BIGINT AS buy_volume,
       coalesce(sum(vol) FILTER (f[8] = 'S'), 0)::BIGINT AS sell_volume,
       (arg_max(oi, deal_id) FILTER (oi IS NOT NULL))::BIGINT AS open_interest
FROM k WHERE rn = 1
GROUP BY day, symbol ORDER BY day, symbol
