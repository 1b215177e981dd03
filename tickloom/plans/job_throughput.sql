-- Input rows per second of each run.
WITH c AS (SELECT log_file, line_no, regexp_replace(line, '\r$', '') AS text FROM job_log_lines),
v AS (
  SELECT log_file, line_no,
    CASE WHEN contains(text, 'Map input records=') THEN TRY_CAST(regexp_extract(text, 'Map input records=([0-9]+)', 1) AS BIGINT) END AS rec,
    CASE WHEN regexp_full_match(text, 'real\t[0-9]+m[0-9]+(\.[0-9]+)?s') THEN
         CAST(regexp_extract(text, '^real\t([0-9]+)m', 1) AS DOUBLE) * 60
         + CAST(regexp_extract(text, 'm([0-9]+(\.[0-9]+)?)s$', 1) AS DOUBLE) END AS wall
  FROM c
), g AS (
  SELECT log_file, arg_min(rec, line_no) FILTER (WHERE rec IS NOT NULL) AS input_records,
         arg_max(wall, line_no) FILTER (WHERE wall IS NOT NULL) AS wall_s
  FROM v GROUP BY log_file
)
SELECT log_file, input_records, wall_s, CASE WHEN wall_s <> 0 THEN input_records / wall_s END AS rows_per_s FROM g
