-- Every deal's price over the last known price of each other instrument, by day.
WITH v AS (
  SELECT DISTINCT symbol, deal_id, price, substr(moment, 1, 8) AS day,
         epoch_ms(try_strptime(substr(moment, 1, 14), '%Y%m%d%H%M%S'))
           + TRY_CAST(substr(moment, 15, 3) AS BIGINT) AS t
  FROM ticks WHERE regexp_full_match(moment, '[0-9]{17}') AND isfinite(price) AND price > 0
), d AS (SELECT * FROM v WHERE t IS NOT NULL),
p AS (SELECT symbol, t, arg_max(price, deal_id) AS price FROM d GROUP BY ALL),
q AS (SELECT d.*, o.symbol AS other FROM d, (SELECT DISTINCT symbol FROM d) o WHERE o.symbol <> d.symbol)
SELECT day, q.symbol, other AS other_symbol, count(*) AS deals, avg(q.price / p.price) AS mean_ratio,
       min(q.price / p.price) AS min_ratio, max(q.price / p.price) AS max_ratio, avg(q.t - p.t) AS mean_age_ms
FROM q ASOF JOIN p ON q.other = p.symbol AND q.t >= p.t GROUP BY ALL
