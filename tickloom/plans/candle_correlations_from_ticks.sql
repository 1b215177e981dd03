-- Five-minute session closes to pair return correlations.
WITH v AS (
  SELECT symbol, moment, deal_id, price, substr(moment, 1, 8) AS day,
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS ts
  FROM ticks
  WHERE regexp_full_match(moment, '[0-9]{17}') AND price IS NOT NULL AND isfinite(price)
), p AS (SELECT *, ts % 86400000 AS tod FROM v WHERE ts IS NOT NULL),
c AS (SELECT symbol, ts - ts % 300000 AS t, arg_max(price, deal_id) AS cl FROM p
      WHERE tod >= 36000000 AND tod < 64800000 GROUP BY 1, 2),
a AS (SELECT x.symbol AS s1, y.symbol AS s2, x.t, x.cl AS c1, y.cl AS c2
      FROM c x JOIN c y ON x.t = y.t AND x.symbol < y.symbol),
r AS (
  SELECT *, lag(c1) OVER w AS p1, lag(c2) OVER w AS p2 FROM a
  WINDOW w AS (PARTITION BY s1, s2 ORDER BY t)
), s AS (
  SELECT *, (c1 - p1) / p1 AS r1, (c2 - p2) / p2 AS r2 FROM r WHERE p1 IS NOT NULL AND p1 <> 0 AND p2 <> 0
)
SELECT s1 AS symbol1, s2 AS symbol2,
       greatest(-1.0, least(1.0, covar_pop(r1, r2) / sqrt(var_pop(r1) * var_pop(r2)))) AS corr,
       count(*) AS n_returns
FROM s GROUP BY s1, s2
HAVING count(*) >= 2 AND var_pop(r1) > 0 AND var_pop(r2) > 0
