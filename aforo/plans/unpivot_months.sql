-- Year-by-month index tables as one row per source and month start.
WITH u AS (
  SELECT source, yr, CAST(unnest(range(1, 13)) AS INT) AS month_no,
         unnest([m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12]) AS value
  FROM index_wide)
SELECT source, make_date(yr, month_no, 1) AS month, value FROM u
