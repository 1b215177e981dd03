-- Word occurrences per length in code points.
WITH w AS (SELECT file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
SELECT CAST(length(word) AS INTEGER) AS word_len, count(*) AS n FROM w GROUP BY 1 ORDER BY 1
