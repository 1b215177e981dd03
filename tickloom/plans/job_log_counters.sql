-- Every counter line of every job block.
WITH c AS (SELECT log_file, line_no, regexp_replace(line, '\r$', '') AS text FROM job_log_lines),
w AS (
  SELECT *, sum(CASE WHEN regexp_matches(text, 'Counters: [0-9]+$') THEN 1 ELSE 0 END)
              OVER (PARTITION BY log_file ORDER BY line_no) AS job,
         last_value(CASE WHEN regexp_matches(text, '^\t[^\t]') THEN trim(text, ' ' || chr(9)) END IGNORE NULLS)
              OVER (PARTITION BY log_file ORDER BY line_no) AS grp
  FROM c
)
SELECT log_file, CAST(job AS INTEGER) AS job, grp,
       trim(regexp_extract(text, '^\t\t(.*)=([0-9]+)$', 1), ' ' || chr(9)) AS name,
       CAST(regexp_extract(text, '^\t\t(.*)=([0-9]+)$', 2) AS BIGINT) AS value
FROM w WHERE job > 0 AND regexp_matches(text, '^\t\t(.*)=([0-9]+)$')
