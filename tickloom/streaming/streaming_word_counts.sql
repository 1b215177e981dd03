-- Word counts with the most frequent words marked.
WITH w AS (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines),
c AS (SELECT word, count(*) AS n FROM w GROUP BY word)
SELECT word, n, n = (SELECT max(n) FROM c) AS top FROM c
