-- The most frequent word or words, ties kept.
WITH w AS (SELECT file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines),
c AS (SELECT word, count(*) AS n FROM w GROUP BY word)
SELECT word, n FROM c WHERE n = (SELECT max(n) FROM c) ORDER BY word
