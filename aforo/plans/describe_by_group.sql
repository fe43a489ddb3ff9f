-- Per station and clean measure: count, mean, sample std, min, interpolated quartiles, max.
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
l AS (
  SELECT station_code, 'precipitation_mm' AS measure, precipitation_mm AS x FROM clean
  UNION ALL SELECT station_code, 'temp_max_c', temp_max_c FROM clean
  UNION ALL SELECT station_code, 'temp_min_c', temp_min_c FROM clean)
SELECT station_code, measure, count(x) AS count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM l GROUP BY 1, 2
