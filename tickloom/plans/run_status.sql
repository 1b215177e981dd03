-- Failed or incomplete runs.
WITH c AS (SELECT log_file, line_no, regexp_replace(line, '\r$', '') AS text FROM job_log_lines),
g AS (
  SELECT log_file,
    CAST(count(*) FILTER (WHERE contains(text, 'INFO mapreduce.Job: Running job:')) AS INTEGER) AS jobs,
    CAST(count(*) FILTER (WHERE ends_with(text, ' completed successfully')) AS INTEGER) AS completed,
    CAST(count(*) FILTER (WHERE contains(text, ' failed with state FAILED')) AS INTEGER) AS failed,
    coalesce(bool_or(regexp_full_match(text, 'real\t[0-9]+m[0-9]+(\.[0-9]+)?s')), false) AS has_real
  FROM c GROUP BY log_file
)
SELECT *, has_real AND failed = 0 AND completed = jobs AS ok FROM g
