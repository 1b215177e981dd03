-- Word occurrences per length in UTF-16 code units.
WITH w AS (SELECT file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
SELECT CAST(length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS word_len,
       count(*) AS n
FROM w GROUP BY 1
