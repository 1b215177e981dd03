-- Lead-lag grid over candle closes re-bucketed to 1 and 5 minutes, shifts -3..3.
WITH b AS (
  SELECT DISTINCT symbol, moment, "open", high, low, "close",
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS t
  FROM candle_bars WHERE regexp_full_match(moment, '[0-9]{17}')
), v AS (SELECT *, t % 86400000 AS tod FROM b WHERE t IS NOT NULL),
c AS (SELECT w, symbol, t - tod % w AS bt, arg_max("close", t) AS cl
      FROM v, (VALUES (60000::BIGINT), (300000)) AS ws(w)
      WHERE tod >= 36000000 AND tod < 67500000 GROUP BY 1, 2, 3),
a AS (SELECT x.w, k, x.symbol AS s1, y.symbol AS s2, x.bt, x.cl AS c1, y.cl AS c2
      FROM c x JOIN (SELECT * FROM c, range(-3, 4) AS ks(k)) y
        ON x.w = y.w AND x.bt = y.bt + y.k * y.w AND x.symbol < y.symbol),
r AS (SELECT *, lag(c1) OVER w AS p1, lag(c2) OVER w AS p2 FROM a
      WINDOW w AS (PARTITION BY w, k, s1, s2 ORDER BY bt)),
st AS (SELECT *, (c1 - p1) / p1 AS r1, (c2 - p2) / p2 AS r2 FROM r WHERE p1 IS NOT NULL AND p1 <> 0 AND p2 <> 0)
SELECT s1 AS symbol1, s2 AS symbol2, CAST(w / 1000 AS INTEGER) AS width_s, CAST(k AS INTEGER) AS shift,
       greatest(-1.0, least(1.0, covar_pop(r1, r2) / sqrt(var_pop(r1) * var_pop(r2)))) AS corr,
       count(*) AS n_returns
FROM st GROUP BY w, k, s1, s2 HAVING count(*) >= 2 AND var_pop(r1) > 0 AND var_pop(r2) > 0
