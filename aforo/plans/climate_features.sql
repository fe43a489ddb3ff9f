-- Per station: raw differences, precipitation lag, and measures and lag scaled over the whole table.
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
w AS (
  SELECT station_code, year_month, precipitation_mm, temp_max_c, temp_min_c,
         precipitation_mm - lag(precipitation_mm) OVER o AS precipitation_diff,
         temp_max_c - lag(temp_max_c) OVER o AS temp_max_diff,
         temp_min_c - lag(temp_min_c) OVER o AS temp_min_diff,
         lag(precipitation_mm) OVER o AS prec_lag1
  FROM d WINDOW o AS (PARTITION BY station_code ORDER BY year_month)),
f AS (SELECT *, coalesce(precipitation_mm, 0) AS p, coalesce(temp_max_c, 0) AS a, coalesce(temp_min_c, 0) AS b, coalesce(prec_lag1, 0) AS l FROM w),
r AS (SELECT min(p) p0, max(p) p1, min(a) a0, max(a) a1, min(b) b0, max(b) b1, min(l) l0, max(l) l1 FROM f)
SELECT station_code, year_month,
       make_date(CAST(year_month // 100 AS INT), CAST(year_month % 100 AS INT), 1) AS month,
       CASE WHEN p1 > p0 THEN (p - p0) / (p1 - p0) ELSE 0.0 END AS precipitation_mm,
       CASE WHEN a1 > a0 THEN (a - a0) / (a1 - a0) ELSE 0.0 END AS temp_max_c,
       CASE WHEN b1 > b0 THEN (b - b0) / (b1 - b0) ELSE 0.0 END AS temp_min_c,
       precipitation_diff, temp_max_diff, temp_min_diff,
       CASE WHEN l1 > l0 THEN (l - l0) / (l1 - l0) ELSE 0.0 END AS prec_lag1
FROM f, r
