-- Rows of the river feed at each cleaning stage and what each stage removes.
WITH typed AS (
  SELECT reading_id, station_code, CASE WHEN regexp_full_match(latitude, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(latitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(longitude, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(longitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(value, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS value,
         CASE WHEN regexp_full_match(observed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(observed_at, '%Y-%m-%dT%H:%M:%S.%g') END AS observed_at, unit, sensor, received_at
  FROM river_readings),
valid AS (SELECT DISTINCT * FROM typed WHERE lat IS NOT NULL AND lon IS NOT NULL AND value IS NOT NULL AND observed_at IS NOT NULL),
c AS (
  SELECT 1 AS step, 'raw' AS stage, (SELECT count(*) FROM river_readings) AS rows
  UNION ALL SELECT 2, 'distinct_ids', (SELECT count(DISTINCT reading_id) FROM river_readings)
  UNION ALL SELECT 3, 'valid', (SELECT count(*) FROM valid)
  UNION ALL SELECT 4, 'in_box', (SELECT count(*) FROM valid WHERE lat BETWEEN 4.0 AND 5.5 AND lon BETWEEN -74.5 AND -73.5)
  UNION ALL SELECT 5, 'under_ceiling', (SELECT count(*) FROM valid WHERE lat BETWEEN 4.0 AND 5.5 AND lon BETWEEN -74.5 AND -73.5 AND value <= 5.0))
SELECT CAST(step AS INT) AS step, stage, CAST(rows AS BIGINT) AS rows, CAST(coalesce(lag(rows) OVER (ORDER BY step) - rows, 0) AS BIGINT) AS lost FROM c
