-- Month-end labelled index values 2015-01..2026-03 from year-by-month tables.
WITH u AS (
  SELECT source, yr, CAST(unnest(range(1, 13)) AS INT) AS month_no,
         unnest([m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12]) AS value
  FROM index_wide)
SELECT source, last_day(make_date(yr, month_no, 1)) AS month_end, value FROM u
WHERE value IS NOT NULL AND last_day(make_date(yr, month_no, 1)) BETWEEN DATE '2015-01-31' AND DATE '2026-03-31'
