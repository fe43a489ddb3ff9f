-- Readings whose observation time parses.
WITH t AS (SELECT reading_id, station_code, CASE WHEN regexp_full_match(observed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(observed_at, '%Y-%m-%dT%H:%M:%S.%g') END AS observed_at FROM river_readings)
SELECT * FROM t WHERE observed_at IS NOT NULL
