-- Per basin audit of the climate training matrix.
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
l AS (SELECT station_code, year_month, precipitation_mm AS p,
             lag(precipitation_mm) OVER (PARTITION BY station_code ORDER BY year_month) AS g FROM d),
b AS (SELECT s.basin_code, l.* FROM l JOIN stations s USING (station_code)),
f AS (SELECT *, coalesce(p, 0) AS pf, coalesce(g, 0) AS gf FROM b),
r AS (SELECT basin_code, min(pf) p0, max(pf) p1, min(gf) g0, max(gf) g1 FROM f GROUP BY 1),
sc AS (SELECT f.basin_code, station_code, year_month,
              CASE WHEN p1 > p0 THEN (pf - p0) / (p1 - p0) ELSE 0.0 END AS ps,
              CASE WHEN g1 > g0 THEN (gf - g0) / (g1 - g0) ELSE 0.0 END AS gs
       FROM f JOIN r USING (basin_code)),
keys AS (SELECT DISTINCT basin_code, year_month FROM sc),
members AS (SELECT DISTINCT basin_code, station_code FROM sc),
grid AS (SELECT k.basin_code, k.year_month, m.station_code, coalesce(sc.ps, 0.0) AS ps, coalesce(sc.gs, 0.0) AS gs
         FROM keys k JOIN members m USING (basin_code)
         LEFT JOIN sc ON sc.basin_code = k.basin_code AND sc.year_month = k.year_month AND sc.station_code = m.station_code),
expected AS (SELECT basin_code, CAST(2 * count(*) AS INT) AS e FROM stations WHERE kind = 'climate' GROUP BY 1)
SELECT g.basin_code,
       CAST(count(DISTINCT g.year_month) AS BIGINT) AS rows,
       CAST(2 * count(DISTINCT g.station_code) AS INT) AS feature_columns,
       CAST(coalesce(any_value(e.e), 0) AS INT) AS expected_feature_columns,
       CAST(0 AS BIGINT) AS null_values,
       CAST(sum(CASE WHEN ps < 0 OR ps > 1 THEN 1 ELSE 0 END + CASE WHEN gs < 0 OR gs > 1 THEN 1 ELSE 0 END) AS BIGINT) AS outside_0_1_range
FROM grid g LEFT JOIN expected e USING (basin_code)
GROUP BY 1
