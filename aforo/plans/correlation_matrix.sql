-- Per station and pair of clean measures, Pearson correlation over pairwise-complete rows.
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
p AS (
  SELECT station_code, 'precipitation_mm' AS column_a, 'temp_max_c' AS column_b, precipitation_mm AS x, temp_max_c AS y FROM clean
  UNION ALL SELECT station_code, 'precipitation_mm', 'temp_min_c', precipitation_mm, temp_min_c FROM clean
  UNION ALL SELECT station_code, 'temp_max_c', 'temp_min_c', temp_max_c, temp_min_c FROM clean)
SELECT station_code, column_a, column_b,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
FROM p GROUP BY 1, 2, 3
