-- Per listed station: basin, kind, first and last month observed in any layer, and the number of such months.
WITH c AS (SELECT station_code, CASE WHEN regexp_full_match(year_month, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(year_month, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS v FROM climate_monthly),
cm AS (SELECT station_code, CASE WHEN CAST(trunc(v) AS BIGINT) // 100 BETWEEN 1 AND 9999 AND CAST(trunc(v) AS BIGINT) % 100 BETWEEN 1 AND 12
                                 THEN make_date(CAST(CAST(trunc(v) AS BIGINT) // 100 AS INT), CAST(CAST(trunc(v) AS BIGINT) % 100 AS INT), 1) END AS month
       FROM c WHERE v - 100 * floor(v / 100) BETWEEN 1 AND 12),
r AS (SELECT station_code, CASE WHEN regexp_full_match(latitude, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(latitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(longitude, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(longitude, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(value, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS value, CASE WHEN regexp_full_match(observed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(observed_at, '%Y-%m-%dT%H:%M:%S.%g') END AS ts FROM river_readings),
rm AS (SELECT station_code, CAST(date_trunc('month', ts) AS DATE) AS month FROM r WHERE lat IS NOT NULL AND lon IS NOT NULL AND value IS NOT NULL AND ts IS NOT NULL),
lm AS (SELECT station_code, CAST(date_trunc('month', CASE WHEN regexp_full_match(sample_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(sample_date, '%Y-%m-%dT%H:%M:%S.%g') END) AS DATE) AS month FROM lab_results),
m AS (SELECT DISTINCT station_code, month FROM (SELECT * FROM cm UNION ALL SELECT * FROM rm UNION ALL SELECT * FROM lm) WHERE month IS NOT NULL),
p AS (SELECT station_code, min(month) AS first_month, max(month) AS last_month, count(*) AS months FROM m GROUP BY 1)
SELECT s.basin_code, s.station_code, s.kind, p.first_month, p.last_month, CAST(coalesce(p.months, 0) AS BIGINT) AS months
FROM stations s LEFT JOIN p USING (station_code)
