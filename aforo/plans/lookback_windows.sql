-- Twelve-month look-back windows per gauge with the next month's level as target.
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
  FROM f WINDOW g AS (PARTITION BY station_code)),
w AS (SELECT station_code, month_end,
             list(level) OVER (PARTITION BY station_code ORDER BY month_end ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS "window",
             count(*) OVER (PARTITION BY station_code ORDER BY month_end ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS n,
             lead(level) OVER (PARTITION BY station_code ORDER BY month_end) AS target
      FROM series)
SELECT station_code, month_end, "window", target FROM w WHERE n = 12 AND target IS NOT NULL
