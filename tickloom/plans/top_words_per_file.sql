-- Most frequent word or words of each file, ties kept.
WITH w AS (SELECT file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines),
c AS (SELECT file_name, word, count(*) AS n FROM w GROUP BY 1, 2)
SELECT file_name, word, n FROM c WHERE n = (SELECT max(n) FROM c c2 WHERE c2.file_name = c.file_name)
