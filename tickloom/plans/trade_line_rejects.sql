-- Non-header lines that are not usable deals, with the first failing rule.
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
)
SELECT src_file, line_no,
       CASE WHEN txt = '' THEN 'blank' WHEN nf < 5 THEN 'fields' WHEN ts IS NULL THEN 'moment'
            WHEN deal_id IS NULL THEN 'deal_id' ELSE 'price' END AS reason, line
FROM p WHERE NOT header AND (nf < 5 OR ts IS NULL OR deal_id IS NULL OR price IS NULL)
