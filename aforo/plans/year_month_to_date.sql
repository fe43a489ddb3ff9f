-- First day of the month named by a valid raw climate key.
WITH t AS (
  SELECT station_code, year_month,
         CASE WHEN regexp_full_match(year_month, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
              THEN CAST(regexp_extract(year_month, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS v
  FROM climate_monthly),
k AS (
  SELECT station_code, year_month,
         CASE WHEN v - 100 * floor(v / 100) BETWEEN 1 AND 12 THEN CAST(trunc(v) AS BIGINT) END AS key
  FROM t)
SELECT station_code, year_month,
       CASE WHEN key // 100 BETWEEN 1 AND 9999 THEN make_date(CAST(key // 100 AS INT), CAST(key % 100 AS INT), 1) END AS month
FROM k
