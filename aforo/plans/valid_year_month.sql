-- Flag raw climate keys that are decimal text with a month part 1..12.
WITH t AS (
  SELECT station_code, year_month,
         CASE WHEN regexp_full_match(year_month, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
              THEN CAST(regexp_extract(year_month, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS v
  FROM climate_monthly)
SELECT station_code, year_month, coalesce(v - 100 * floor(v / 100) BETWEEN 1 AND 12, false) AS valid FROM t
