-- The ten words of each file with the highest count times log of (files / files with the word).
WITH w AS (
  SELECT file_name, unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM corpus_lines
), c AS (SELECT file_name, word, count(*) AS n FROM w WHERE word <> '' GROUP BY ALL),
f AS (SELECT *, count(*) OVER (PARTITION BY word) AS files, (SELECT count(DISTINCT file_name) FROM c) AS total FROM c),
s AS (SELECT *, n * ln(total / files) AS score FROM f WHERE files < total)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY round(score, 9) DESC, word) AS INT) AS rank,
       word, n, files, score
FROM s QUALIFY rank <= 10
