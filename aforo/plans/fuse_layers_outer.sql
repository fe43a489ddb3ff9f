-- Monthly climate, level and pH layers per basin, full outer on (basin, month).
WITH t AS (SELECT *, CASE WHEN regexp_full_match(year_month, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(year_month, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS v FROM climate_monthly),
clean AS (SELECT DISTINCT station_code, CAST(trunc(v) AS BIGINT) AS year_month,
                 CASE WHEN NOT isnan(precipitation_mm) THEN precipitation_mm END AS precipitation_mm,
                 CASE WHEN NOT isnan(temp_max_c) THEN temp_max_c END AS temp_max_c,
                 CASE WHEN NOT isnan(temp_min_c) THEN temp_min_c END AS temp_min_c, source_file, loaded_at
          FROM t WHERE v - 100 * floor(v / 100) BETWEEN 1 AND 12),
cl AS (SELECT s.basin_code, make_date(CAST(c.year_month // 100 AS INT), CAST(c.year_month % 100 AS INT), 1) AS month, avg(c.precipitation_mm) AS precipitation
       FROM clean c JOIN stations s USING (station_code) GROUP BY 1, 2),
typed AS (SELECT DISTINCT reading_id, station_code, CASE WHEN regexp_full_match(latitude, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(latitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(longitude, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(longitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(value, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS value, CASE WHEN regexp_full_match(observed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(observed_at, '%Y-%m-%dT%H:%M:%S.%g') END AS observed_at FROM river_readings),
lv AS (SELECT s.basin_code, CAST(date_trunc('month', observed_at) AS DATE) AS month, avg(value) AS level
       FROM typed JOIN stations s USING (station_code)
       WHERE typed.lat IS NOT NULL AND typed.lon IS NOT NULL AND typed.value IS NOT NULL AND typed.observed_at IS NOT NULL GROUP BY 1, 2),
q AS (SELECT station_code, CAST(date_trunc('month', CASE WHEN regexp_full_match(sample_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(sample_date, '%Y-%m-%dT%H:%M:%S.%g') END) AS DATE) AS month,
             CASE WHEN regexp_full_match(replace(replace(replace(result, '<', ''), '>', ''), ',', '.'), '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(replace(replace(replace(result, '<', ''), '>', ''), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS value
      FROM lab_results WHERE trim(parameter) = 'PH'),
ph AS (SELECT s.basin_code, month, avg(value) AS ph FROM q JOIN stations s USING (station_code) WHERE month IS NOT NULL GROUP BY 1, 2),
k AS (SELECT basin_code, month FROM cl UNION SELECT basin_code, month FROM lv UNION SELECT basin_code, month FROM ph)
SELECT k.basin_code, k.month, cl.precipitation, lv.level, ph.ph
FROM k LEFT JOIN cl USING (basin_code, month) LEFT JOIN lv USING (basin_code, month) LEFT JOIN ph USING (basin_code, month)
