-- Dense monthly mean level per gauge from its first to its last month.
WITH typed AS (
  SELECT reading_id, station_code, CASE WHEN regexp_full_match(latitude, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(latitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(longitude, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(longitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(value, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS value,
         CASE WHEN regexp_full_match(observed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(observed_at, '%Y-%m-%dT%H:%M:%S.%g') END AS observed_at, unit, sensor, received_at
  FROM river_readings),
valid AS (SELECT DISTINCT * FROM typed WHERE lat IS NOT NULL AND lon IS NOT NULL AND value IS NOT NULL AND observed_at IS NOT NULL),
m AS (SELECT station_code, CAST(date_trunc('month', observed_at) AS DATE) AS month, avg(value) AS level FROM valid GROUP BY 1, 2),
b AS (SELECT station_code, min(month) AS lo, max(month) AS hi FROM m GROUP BY 1),
s AS (SELECT station_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b)
SELECT s.station_code, last_day(s.month) AS month_end, m.level FROM s LEFT JOIN m USING (station_code, month)
