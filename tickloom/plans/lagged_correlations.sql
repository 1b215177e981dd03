-- Lead-lag grid from raw lines with exactly eight fields: widths 5 and 10 s, shifts -2..2.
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
c AS (SELECT w, symbol, ts - tod % w AS t, arg_max(price, (deal_id, ts, price)) AS cl
      FROM d, (VALUES (5000::BIGINT), (10000)) AS ws(w) WHERE nf = 8 GROUP BY 1, 2, 3),
a AS (SELECT x.w, k, x.symbol AS s1, y.symbol AS s2, x.t, x.cl AS c1, y.cl AS c2
      FROM c x JOIN (SELECT * FROM c, range(-2, 3) AS ks(k)) y
        ON x.w = y.w AND x.t = y.t + y.k * y.w AND x.symbol < y.symbol),
r AS (SELECT *, lag(c1) OVER w AS p1, lag(c2) OVER w AS p2 FROM a
      WINDOW w AS (PARTITION BY w, k, s1, s2 ORDER BY t)),
st AS (SELECT *, (c1 - p1) / p1 AS r1, (c2 - p2) / p2 AS r2 FROM r WHERE p1 IS NOT NULL AND p1 <> 0 AND p2 <> 0)
SELECT s1 AS symbol1, s2 AS symbol2, CAST(w / 1000 AS INTEGER) AS width_s, CAST(k AS INTEGER) AS shift,
       greatest(-1.0, least(1.0, covar_pop(r1, r2) / sqrt(var_pop(r1) * var_pop(r2)))) AS corr
FROM st GROUP BY w, k, s1, s2 HAVING count(*) >= 2 AND var_pop(r1) > 0 AND var_pop(r2) > 0
