-- Readings at or below the 5.0 ceiling, repeats kept.
WITH t AS (SELECT reading_id, station_code, CASE WHEN regexp_full_match(value, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS value FROM river_readings)
SELECT * FROM t WHERE value <= 5.0
