-- Stored symbols with stray white space or lower case, and whether the clean code exists.
WITH s AS (SELECT symbol, count(*) AS "rows" FROM ticks GROUP BY symbol),
c AS (SELECT symbol, "rows",
             translate(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz',
                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS canonical FROM s)
SELECT c.symbol, c.canonical, c."rows", EXISTS (SELECT 1 FROM s WHERE s.symbol = c.canonical) AS canonical_exists
FROM c WHERE c.canonical <> c.symbol
