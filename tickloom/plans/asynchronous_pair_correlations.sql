-- Products of the returns of all overlapping price steps of two instruments, scaled by their own sums of squares.
WITH v AS (
  SELECT symbol, deal_id, price,
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS t
  FROM ticks WHERE regexp_full_match(moment, '[0-9]{17}') AND isfinite(price) AND price > 0
), p AS (SELECT symbol, t, t // 86400000 AS day, arg_max(price, deal_id) AS price FROM v WHERE t IS NOT NULL GROUP BY ALL),
s AS (SELECT symbol, day, t AS a, lead(t) OVER w AS b, lead(price) OVER w / price - 1 AS r FROM p
      WINDOW w AS (PARTITION BY symbol, day ORDER BY t)),
q AS (SELECT symbol, sum(r * r) AS q FROM s WHERE b IS NOT NULL GROUP BY symbol HAVING q > 0),
o AS (SELECT x.symbol AS s1, y.symbol AS s2, sum(x.r * y.r) AS c, count(*) AS n
      FROM s x JOIN s y ON x.day = y.day AND x.symbol < y.symbol AND x.a < y.b AND y.a < x.b GROUP BY ALL)
SELECT s1 AS symbol1, s2 AS symbol2, CASE WHEN abs(c / sqrt(x.q * y.q)) < 1e-12 THEN 0 ELSE c / sqrt(x.q * y.q) END AS corr,
       n AS overlaps
FROM o JOIN q x ON x.symbol = s1 JOIN q y ON y.symbol = s2
