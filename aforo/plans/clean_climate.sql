-- Valid climate rows with integer keys and NaN measures as null.
WITH t AS (
  SELECT *,
         CASE WHEN regexp_full_match(year_month, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
              THEN CAST(regexp_extract(year_month, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS v
  FROM climate_monthly)
SELECT station_code, CAST(trunc(v) AS BIGINT) AS year_month,
       CASE WHEN NOT isnan(precipitation_mm) THEN precipitation_mm END AS precipitation_mm,
       CASE WHEN NOT isnan(temp_max_c) THEN temp_max_c END AS temp_max_c,
       CASE WHEN NOT isnan(temp_min_c) THEN temp_min_c END AS temp_min_c,
       source_file, loaded_at
FROM t WHERE v - 100 * floor(v / 100) BETWEEN 1 AND 12
