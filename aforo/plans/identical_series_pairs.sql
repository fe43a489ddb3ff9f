-- Pairs of stations whose sets of clean (key, measures) rows are equal.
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
d AS (SELECT DISTINCT station_code, year_month, precipitation_mm, temp_max_c, temp_min_c FROM clean),
s AS (
  SELECT station_code,
         string_agg(concat_ws('|', year_month, coalesce(CAST(precipitation_mm AS VARCHAR), '-'),
                              coalesce(CAST(temp_max_c AS VARCHAR), '-'), coalesce(CAST(temp_min_c AS VARCHAR), '-')), ';'
                    ORDER BY year_month, precipitation_mm NULLS FIRST, temp_max_c NULLS FIRST, temp_min_c NULLS FIRST) AS sig
  FROM d GROUP BY 1)
SELECT a.station_code AS station_a, b.station_code AS station_b
FROM s a JOIN s b ON a.sig = b.sig AND a.station_code < b.station_code
