-- Five-minute session candles for trading days 20250331 to 20250404 inclusive, each deal from its first line.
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
k AS (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY src_file, line_no) AS rn FROM d)
SELECT symbol, strftime(epoch_ms(ts - tod % 300000), '%Y%m%d%H%M%S%g') AS moment,
       arg_min(price, deal_id) AS "open", max(price) AS high, min(price) AS low, arg_max(price, deal_id) AS "close"
FROM k
WHERE rn = 1 AND tod >= 36000000 AND tod < 64800000 AND day BETWEEN '20250331' AND '20250404'
GROUP BY symbol, ts - tod % 300000
