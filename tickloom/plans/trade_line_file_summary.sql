-- Per export file: lines, headers, valid, rejected and repeated deals, and time covered.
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
rk AS (SELECT src_file, row_number() OVER (PARTITION BY deal_id ORDER BY src_file, line_no) AS rn FROM d),
rep AS (SELECT src_file, count(*) FILTER (WHERE rn > 1) AS repeated FROM rk GROUP BY 1),
agg AS (
  SELECT src_file, count(*) AS lines, count(*) FILTER (WHERE header) AS headers,
         count(*) FILTER (WHERE NOT header AND nf >= 5 AND ts IS NOT NULL AND deal_id IS NOT NULL AND price IS NOT NULL) AS valid
  FROM p GROUP BY 1
), mm AS (SELECT src_file, min(moment) AS first_moment, max(moment) AS last_moment FROM d GROUP BY 1)
SELECT agg.src_file, lines, headers, valid, lines - headers - valid AS rejected,
       coalesce(repeated, 0) AS repeated, first_moment, last_moment
FROM agg LEFT JOIN rep USING (src_file) LEFT JOIN mm USING (src_file)
