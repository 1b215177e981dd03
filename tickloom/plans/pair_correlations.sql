-- Pair return correlations over shared session moments of the candle files.
WITH b AS (
  SELECT DISTINCT symbol, moment, "open", high, low, "close",
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS t
  FROM candle_bars WHERE regexp_full_match(moment, '[0-9]{17}')
), v AS (SELECT *, t % 86400000 AS tod FROM b WHERE t IS NOT NULL),
a AS (SELECT x.symbol AS s1, y.symbol AS s2, x.t, x."close" AS c1, y."close" AS c2, x.moment
      FROM v x JOIN v y ON x.t = y.t AND x.symbol < y.symbol WHERE x.tod >= 36000000 AND x.tod < 64800000),
r AS (SELECT *, lag(c1) OVER w AS p1, lag(c2) OVER w AS p2, lag(moment) OVER w AS pm FROM a
      WINDOW w AS (PARTITION BY s1, s2 ORDER BY t)),
s AS (SELECT *, (c1 - p1) / p1 AS r1, (c2 - p2) / p2 AS r2 FROM r WHERE p1 IS NOT NULL AND p1 <> 0 AND p2 <> 0)
SELECT s1 AS symbol1, s2 AS symbol2,
       greatest(-1.0, least(1.0, covar_pop(r1, r2) / sqrt(var_pop(r1) * var_pop(r2)))) AS corr
FROM s GROUP BY s1, s2 HAVING count(*) >= 2 AND var_pop(r1) > 0 AND var_pop(r2) > 0
ORDER BY abs(corr) DESC, symbol1, symbol2
