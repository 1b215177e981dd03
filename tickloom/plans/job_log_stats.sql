-- Per run log: task time, storage bytes and wall-clock seconds.
WITH c AS (SELECT log_file, line_no, regexp_replace(line, '\r$', '') AS text FROM job_log_lines),
v AS (
  SELECT log_file, line_no,
    coalesce(CASE WHEN contains(text, 'Total time spent by all map tasks (ms)=') THEN TRY_CAST(regexp_extract(text, 'Total time spent by all map tasks \(ms\)=([0-9]+)', 1) AS BIGINT) END, 0)
    + coalesce(CASE WHEN contains(text, 'Total time spent by all reduce tasks (ms)=') THEN TRY_CAST(regexp_extract(text, 'Total time spent by all reduce tasks \(ms\)=([0-9]+)', 1) AS BIGINT) END, 0) AS task,
    coalesce(CASE WHEN contains(text, 'FILE: Number of bytes read=') THEN TRY_CAST(regexp_extract(text, 'FILE: Number of bytes read=([0-9]+)', 1) AS BIGINT) END, 0)
    + coalesce(CASE WHEN contains(text, 'FILE: Number of bytes written=') THEN TRY_CAST(regexp_extract(text, 'FILE: Number of bytes written=([0-9]+)', 1) AS BIGINT) END, 0)
    + coalesce(CASE WHEN contains(text, 'WASB: Number of bytes read=') THEN TRY_CAST(regexp_extract(text, 'WASB: Number of bytes read=([0-9]+)', 1) AS BIGINT) END, 0)
    + coalesce(CASE WHEN contains(text, 'WASB: Number of bytes written=') THEN TRY_CAST(regexp_extract(text, 'WASB: Number of bytes written=([0-9]+)', 1) AS BIGINT) END, 0) AS io,
    CASE WHEN regexp_full_match(text, 'real\t[0-9]+m[0-9]+(\.[0-9]+)?s') THEN
         CAST(regexp_extract(text, '^real\t([0-9]+)m', 1) AS DOUBLE) * 60
         + CAST(regexp_extract(text, 'm([0-9]+(\.[0-9]+)?)s$', 1) AS DOUBLE) END AS wall
  FROM c
)
SELECT log_file, CAST(sum(task) AS BIGINT) AS task_ms, CAST(sum(io) AS BIGINT) AS io_bytes,
       arg_max(wall, line_no) FILTER (WHERE wall IS NOT NULL) AS wall_s
FROM v GROUP BY log_file
