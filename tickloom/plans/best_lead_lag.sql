-- Per pair and width, the signed lag with the strongest return correlation.
WITH v AS (
  SELECT symbol, moment, deal_id, price, substr(moment, 1, 8) AS day,
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS ts
  FROM ticks
  WHERE regexp_full_match(moment, '[0-9]{17}') AND price IS NOT NULL AND isfinite(price)
), p AS (SELECT *, ts % 86400000 AS tod FROM v WHERE ts IS NOT NULL),
c AS (SELECT w, symbol, ts - tod % w AS t, arg_max(price, deal_id) AS cl
      FROM p, (VALUES (60000::BIGINT), (300000)) AS ws(w) WHERE TRUE GROUP BY 1, 2, 3),
a AS (SELECT x.w, k, x.symbol AS s1, y.symbol AS s2, x.t, x.cl AS c1, y.cl AS c2
      FROM c x JOIN (SELECT * FROM c, range(-5, 6) AS ks(k)) y
        ON x.w = y.w AND x.t = y.t + y.k * y.w AND x.symbol < y.symbol),
r AS (
  SELECT *, lag(c1) OVER w AS p1, lag(c2) OVER w AS p2 FROM a
  WINDOW w AS (PARTITION BY w, k, s1, s2 ORDER BY t)
), s AS (
  SELECT *, (c1 - p1) / p1 AS r1, (c2 - p2) / p2 AS r2 FROM r WHERE p1 IS NOT NULL AND p1 <> 0 AND p2 <> 0
),
g AS (
  SELECT w, k, s1, s2, greatest(-1.0, least(1.0, covar_pop(r1, r2) / sqrt(var_pop(r1) * var_pop(r2)))) AS corr
  FROM s GROUP BY w, k, s1, s2 HAVING count(*) >= 10 AND var_pop(r1) > 0 AND var_pop(r2) > 0
)
SELECT s1 AS symbol1, s2 AS symbol2, CAST(w / 1000 AS INTEGER) AS width_s,
       CAST(arg_min(k, (-abs(corr), abs(k), k)) AS INTEGER) AS best_shift,
       arg_min(corr, (-abs(corr), abs(k), k)) AS best_corr,
       max(corr) FILTER (WHERE k = 0) AS zero_corr
FROM g GROUP BY s1, s2, w
