-- Runs of readings above the gauge's 95 % level with at most 72 hours between them.
WITH typed AS (
  SELECT DISTINCT reading_id, station_code, CASE WHEN regexp_full_match(latitude, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(latitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(longitude, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(longitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(value, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS v, CASE WHEN regexp_full_match(observed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(observed_at, '%Y-%m-%dT%H:%M:%S.%g') END AS ts, unit
  FROM river_readings),
l AS (SELECT station_code, ts, round(CASE WHEN unit = 'cm' THEN v / 100 ELSE v END, 5) AS level FROM typed
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND v IS NOT NULL AND ts IS NOT NULL),
counted AS (SELECT * FROM l WHERE level <= 5),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY level) AS i, count(*) OVER (PARTITION BY station_code) AS n FROM counted),
limits AS (SELECT station_code, min(level) AS threshold FROM ranked WHERE 100 * i >= 95 * n GROUP BY 1),
high AS (SELECT c.*, threshold FROM counted c JOIN limits USING (station_code) WHERE level > threshold),
gaps AS (SELECT *, lag(ts) OVER (PARTITION BY station_code ORDER BY ts) AS before FROM high),
runs AS (SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 72 HOURS THEN 1 ELSE 0 END)
                   OVER (PARTITION BY station_code ORDER BY ts RANGE UNBOUNDED PRECEDING) AS event FROM gaps)
SELECT station_code, min(ts) AS start_at, max(ts) AS end_at, count(*) AS readings, any_value(threshold) AS threshold, max(level) AS peak,
       arg_min(ts, {'a': -level, 'b': ts}) AS peak_at
FROM runs GROUP BY station_code, event
