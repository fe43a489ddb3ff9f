-- Per station, the n-th row dated by the month of the n-th weekly Sunday from 2015-01-04.
WITH t AS (
  SELECT *,
         CASE WHEN regexp_full_match(year_month, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
              THEN CAST(regexp_extract(year_month, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS v
  FROM climate_monthly),
clean AS (
  SELECT station_code, CAST(trunc(v) AS BIGINT) AS year_month,
         CASE WHEN NOT isnan(precipitation_mm) THEN precipitation_mm END AS precipitation_mm,
         CASE WHEN NOT isnan(temp_max_c) THEN temp_max_c END AS temp_max_c,
         CASE WHEN NOT isnan(temp_min_c) THEN temp_min_c END AS temp_min_c,
         source_file, loaded_at
  FROM t WHERE v - 100 * floor(v / 100) BETWEEN 1 AND 12),
d AS (SELECT DISTINCT * FROM clean),
n AS (SELECT station_code, year_month, row_number() OVER (PARTITION BY station_code ORDER BY year_month) AS n FROM d)
SELECT station_code, year_month,
       CAST(date_trunc('month', DATE '2015-01-04' + CAST(7 * (n - 1) AS INT)) AS DATE) AS month
FROM n
