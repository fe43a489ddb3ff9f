-- One audit row per published table: the climate matrix, the level series, the quality matrix and the index series.
WITH fr AS (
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
),
rl AS (
  WITH typed AS (
    SELECT reading_id, station_code, CASE WHEN regexp_full_match(latitude, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(latitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(longitude, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(longitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(value, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS value,
           CASE WHEN regexp_full_match(observed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(observed_at, '%Y-%m-%dT%H:%M:%S.%g') END AS observed_at, unit, sensor, received_at
    FROM river_readings),
  kept AS (SELECT DISTINCT * FROM typed WHERE lat BETWEEN 4.0 AND 5.5 AND lon BETWEEN -74.5 AND -73.5 AND value <= 5.0 AND observed_at IS NOT NULL),
  m AS (SELECT station_code, CAST(date_trunc('month', observed_at) AS DATE) AS month, avg(value) AS level FROM kept GROUP BY 1, 2),
  b AS (SELECT station_code, min(month) AS lo, max(month) AS hi FROM m GROUP BY 1),
  s AS (SELECT station_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
  d AS (SELECT s.station_code, s.month, year(s.month) * 12 + month(s.month) AS i, m.level FROM s LEFT JOIN m USING (station_code, month)),
  n AS (SELECT *,
          last_value(CASE WHEN level IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS i0,
          last_value(level IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
          first_value(CASE WHEN level IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS i1,
          first_value(level IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1
        FROM d),
  f AS (SELECT station_code, month, coalesce(level, CASE WHEN i1 > i0 THEN v0 + (v1 - v0) * (i - i0) / (i1 - i0) END, v0, v1) AS level FROM n),
  series AS (
    SELECT station_code, last_day(month) AS month_end, level,
           CASE WHEN max(level) OVER g > min(level) OVER g THEN (level - min(level) OVER g) / (max(level) OVER g - min(level) OVER g) ELSE 0.0 END AS level_norm
    FROM f WINDOW g AS (PARTITION BY station_code))
  SELECT * FROM series
),
wq AS (
  WITH rows AS (SELECT 'ALTAVERDE' AS body, parameter, result, sample_date FROM lab_results WHERE contains(upper(water_body), 'ALTAVERDE')),
  cnt AS (SELECT body, parameter, count(*) AS n FROM rows GROUP BY 1, 2),
  top AS (SELECT body, parameter FROM (SELECT *, row_number() OVER (PARTITION BY body ORDER BY n DESC, parameter) AS r FROM cnt) WHERE r <= 10),
  typed AS (SELECT r.body, r.parameter, CASE WHEN regexp_full_match(r.sample_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(r.sample_date, '%Y-%m-%dT%H:%M:%S.%g') END AS ts, CASE WHEN regexp_full_match(r.result, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(r.result, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS v FROM rows r JOIN top USING (body, parameter)),
  per_ts AS (SELECT body, parameter, ts, avg(v) AS v FROM typed WHERE ts IS NOT NULL GROUP BY 1, 2, 3),
  monthly AS (SELECT body, parameter, CAST(date_trunc('month', ts) AS DATE) AS month, avg(v) AS v FROM per_ts GROUP BY 1, 2, 3 HAVING avg(v) IS NOT NULL),
  bounds AS (SELECT body, min(month) AS lo, max(month) AS hi FROM monthly GROUP BY 1),
  params AS (SELECT DISTINCT body, parameter FROM monthly),
  spine AS (SELECT p.body, p.parameter, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM params p JOIN bounds b USING (body)),
  d AS (SELECT s.body, s.parameter, s.month, year(s.month) * 12 + month(s.month) AS i, m.v FROM spine s LEFT JOIN monthly m USING (body, parameter, month)),
  n AS (SELECT *,
          last_value(CASE WHEN v IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY body, parameter ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS i0,
          last_value(v IGNORE NULLS) OVER (PARTITION BY body, parameter ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
          first_value(CASE WHEN v IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY body, parameter ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS i1,
          first_value(v IGNORE NULLS) OVER (PARTITION BY body, parameter ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1
        FROM d),
  panel AS (SELECT body, last_day(month) AS month_end, parameter, coalesce(v, CASE WHEN i1 > i0 THEN v0 + (v1 - v0) * (i - i0) / (i1 - i0) END, v0, v1) AS value FROM n)
  SELECT month_end, parameter, value FROM panel
),
ci AS (
  WITH t AS (SELECT source, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS tok FROM index_lines),
  ok AS (SELECT source, tok FROM t
         WHERE len(tok) >= 3 AND regexp_full_match(tok[1], '[0-9]+') AND regexp_full_match(tok[2], '[0-9]+')
           AND TRY_CAST(tok[2] AS INT) BETWEEN 1 AND 12
           AND regexp_full_match(tok[3], '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')),
  m AS (SELECT source, last_day(make_date(CAST(tok[1] AS INT), CAST(tok[2] AS INT), 1)) AS month_end, CAST(tok[3] AS DOUBLE) AS value FROM ok)
  SELECT * FROM m WHERE month_end BETWEEN DATE '2015-01-31' AND DATE '2026-03-31'
)
SELECT 'climate_master' AS artifact, CAST(sum(rows) AS BIGINT) AS rows, CAST(3 AS INT) AS columns,
       CAST(sum(null_values) AS BIGINT) AS null_values, CAST(0 AS BIGINT) AS duplicate_rows,
       CAST(sum(outside_0_1_range) AS BIGINT) AS outside_0_1_range
FROM fr
UNION ALL
SELECT 'river_level_series' AS artifact, CAST(count(*) AS BIGINT) AS rows, CAST(4 AS INT) AS columns,
       CAST(count(*) FILTER (WHERE station_code IS NULL) + count(*) FILTER (WHERE month_end IS NULL) + count(*) FILTER (WHERE level IS NULL) + count(*) FILTER (WHERE level_norm IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rl)) AS BIGINT) AS duplicate_rows,
       CAST(NULL AS BIGINT) AS outside_0_1_range
FROM rl
UNION ALL
SELECT 'water_quality_matrix' AS artifact, CAST(count(*) AS BIGINT) AS rows, CAST(3 AS INT) AS columns,
       CAST(count(*) FILTER (WHERE month_end IS NULL) + count(*) FILTER (WHERE parameter IS NULL) + count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wq)) AS BIGINT) AS duplicate_rows,
       CAST(NULL AS BIGINT) AS outside_0_1_range
FROM wq
UNION ALL
SELECT 'climate_index_series' AS artifact, CAST(count(*) AS BIGINT) AS rows, CAST(3 AS INT) AS columns,
       CAST(count(*) FILTER (WHERE source IS NULL) + count(*) FILTER (WHERE month_end IS NULL) + count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ci)) AS BIGINT) AS duplicate_rows,
       CAST(NULL AS BIGINT) AS outside_0_1_range
FROM ci
