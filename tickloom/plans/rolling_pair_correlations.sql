-- Pair return correlations over every window of five trading days.
WITH v AS (
  SELECT DISTINCT symbol, "close", substr(moment, 1, 8) AS day,
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS t
  FROM candle_bars WHERE regexp_full_match(moment, '[0-9]{17}')
), b AS (SELECT * FROM v WHERE t IS NOT NULL AND t % 86400000 >= 36000000 AND t % 86400000 < 64800000),
d AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT day FROM b)),
a AS (SELECT e.day, x.symbol AS s1, y.symbol AS s2, x.t, x."close" AS c1, y."close" AS c2
      FROM b x JOIN b y ON x.t = y.t AND x.symbol < y.symbol JOIN d ON d.day = x.day
      JOIN d e ON e.n BETWEEN d.n AND d.n + 4 AND e.n >= 5),
r AS (SELECT *, lag(c1) OVER w AS p1, lag(c2) OVER w AS p2 FROM a WINDOW w AS (PARTITION BY day, s1, s2 ORDER BY t)),
s AS (SELECT *, (c1 - p1) / p1 AS r1, (c2 - p2) / p2 AS r2 FROM r WHERE p1 <> 0 AND p2 <> 0)
SELECT day, s1 AS symbol1, s2 AS symbol2,
       greatest(-1.0, least(1.0, covar_pop(r1, r2) / sqrt(var_pop(r1) * var_pop(r2)))) AS corr, count(*) AS n_returns
FROM s GROUP BY ALL HAVING count(*) >= 2 AND var_pop(r1) > 0 AND var_pop(r2) > 0
