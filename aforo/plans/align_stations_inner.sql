-- Per basin, the keys every station of the basin reports, with all their rows.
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
b AS (SELECT s.basin_code, d.* FROM d JOIN stations s USING (station_code)),
nb AS (SELECT basin_code, count(DISTINCT station_code) AS n FROM b GROUP BY 1),
nk AS (SELECT basin_code, year_month, count(DISTINCT station_code) AS n FROM b GROUP BY 1, 2),
keep AS (SELECT nk.basin_code, nk.year_month FROM nk JOIN nb ON nk.basin_code = nb.basin_code AND nk.n = nb.n)
SELECT b.basin_code, b.year_month, b.station_code, b.precipitation_mm, b.temp_max_c, b.temp_min_c
FROM b JOIN keep USING (basin_code, year_month)
