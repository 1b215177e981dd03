-- Line, blank-line and word totals per text file.
WITH l AS (SELECT file_name, line_no, line, len(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS w FROM corpus_lines)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE w = 0) AS blank_lines, sum(w) AS words,
       max(w) AS max_words, count(*) FILTER (WHERE ends_with(line, chr(13))) AS crlf_lines, max(line_no) AS max_line_no
FROM l GROUP BY file_name
