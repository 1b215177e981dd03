-- Each family's leading contract at every moment, earlier prices scaled by the ratios at which contracts change.
WITH timed AS (
  SELECT *, try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S') AS ts
  FROM contract_bars WHERE regexp_full_match(moment, '[0-9]{17}')
), v AS (
  SELECT left(symbol, length(symbol) - 2) AS family, right(symbol, 1) || substr(symbol, length(symbol) - 1, 1) AS term,
         symbol, moment, left(moment, 8) AS day, close, coalesce(volume, 0) AS volume
  FROM timed
  WHERE ts IS NOT NULL AND substr(moment, 13, 5) = '00000' AND minute(ts) % 5 = 0 AND isfinite(close) AND close > 0
  QUALIFY row_number() OVER (PARTITION BY symbol, moment ORDER BY delivery DESC) = 1
), leaders AS (
  SELECT family, day, term FROM v GROUP BY family, day, term
  QUALIFY row_number() OVER (PARTITION BY family, day ORDER BY sum(volume) DESC, term) = 1
), fronts AS (SELECT family, day, max(term) OVER (PARTITION BY family ORDER BY day) AS term FROM leaders),
series AS (SELECT v.* FROM v JOIN fronts USING (family, day, term)),
rolls AS (
  SELECT family, term, min(moment) AS start, lag(term) OVER (PARTITION BY family ORDER BY term) AS old
  FROM series GROUP BY family, term
), ratios AS (
  SELECT r.family, r.term, arg_max(n.close / o.close, n.moment) AS ratio
  FROM rolls r JOIN v n ON n.family = r.family AND n.term = r.term AND n.moment < r.start
  JOIN v o ON o.family = r.family AND o.term = r.old AND o.moment = n.moment
  GROUP BY r.family, r.term
)
SELECT family, moment, symbol AS contract, close,
       close * coalesce((SELECT product(ratio) FROM ratios r WHERE r.family = s.family AND r.term > s.term), 1) AS adj_close
FROM series s
