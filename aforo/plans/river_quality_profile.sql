-- Yearly means per station of a river, beside the next station upstream.
WITH r AS (
  SELECT trim(translate(upper(water_body), 'ÁÉÍÓÚ', 'AEIOU')) AS body, trim(parameter) AS parameter, station_code,
         CASE WHEN regexp_full_match(sample_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(sample_date, '%Y-%m-%dT%H:%M:%S.%g') END AS ts, CASE WHEN regexp_full_match(translate(result, ',<>', '.'), '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(translate(result, ',<>', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS v,
         contains(result, '<') OR contains(result, '>') AS is_limit
  FROM lab_results),
k AS (SELECT * FROM r WHERE body IS NOT NULL AND ts IS NOT NULL AND v IS NOT NULL),
p AS (SELECT body, parameter, station_code, ts, avg(v) AS v FROM k GROUP BY 1, 2, 3, 4),
y AS (SELECT body, parameter, CAST(year(ts) AS INT) AS year, station_code, avg(v) AS value FROM p GROUP BY 1, 2, 3, 4),
h AS (SELECT station_code, elevation_m FROM stations WHERE elevation_m IS NOT NULL AND NOT isnan(elevation_m))
SELECT body, parameter, year, station_code, CAST(row_number() OVER river AS INT) AS position, value,
       lag(station_code) OVER river AS upstream_station, lag(value) OVER river AS upstream_value
FROM y JOIN h USING (station_code)
WINDOW river AS (PARTITION BY body, parameter, year ORDER BY elevation_m DESC, station_code)
