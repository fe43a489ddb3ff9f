-- Month-end labelled index values 2015-01..2026-03 parsed from text lines.
WITH t AS (SELECT source, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS tok FROM index_lines),
ok AS (SELECT source, tok FROM t
       WHERE len(tok) >= 3 AND regexp_full_match(tok[1], '[0-9]+') AND regexp_full_match(tok[2], '[0-9]+')
         AND TRY_CAST(tok[2] AS INT) BETWEEN 1 AND 12
         AND regexp_full_match(tok[3], '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')),
m AS (SELECT source, last_day(make_date(CAST(tok[1] AS INT), CAST(tok[2] AS INT), 1)) AS month_end, CAST(tok[3] AS DOUBLE) AS value FROM ok)
SELECT * FROM m WHERE month_end BETWEEN DATE '2015-01-31' AND DATE '2026-03-31'
