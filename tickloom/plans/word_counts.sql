-- Occurrences and files of every distinct word.
WITH w AS (SELECT file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
SELECT word, count(*) AS n, count(DISTINCT file_name) AS files FROM w GROUP BY word
