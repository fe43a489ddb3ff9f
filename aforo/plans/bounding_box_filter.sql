-- Typed readings inside the basin box, repeats kept.
WITH typed AS (
  SELECT reading_id, station_code, CASE WHEN regexp_full_match(latitude, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(latitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(longitude, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(longitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(value, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS value,
         CASE WHEN regexp_full_match(observed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(observed_at, '%Y-%m-%dT%H:%M:%S.%g') END AS observed_at, unit, sensor, received_at
  FROM river_readings)
SELECT reading_id, station_code, lat, lon, value, observed_at FROM typed
WHERE lat BETWEEN 4.0 AND 5.5 AND lon BETWEEN -74.5 AND -73.5
