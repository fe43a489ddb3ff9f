-- Per station and month, each measure from the last workbook value, else the last payload value.
WITH p AS (SELECT payload_id, station_code, fetched_at, body FROM climate_payloads WHERE json_valid(body)),
k AS (
  SELECT payload_id, station_code, fetched_at, body,
         unnest(list_distinct(list_concat(
           coalesce(json_keys(body, '$.properties.parameter.PRECTOTCORR'), []),
           coalesce(json_keys(body, '$.properties.parameter.T2M_MAX'), []),
           coalesce(json_keys(body, '$.properties.parameter.T2M_MIN'), [])))) AS k
  FROM p),
v AS (
  SELECT payload_id, station_code, fetched_at, TRY_CAST(k AS BIGINT) AS year_month,
         TRY_CAST(json_extract(body, '$.properties.parameter.PRECTOTCORR."' || k || '"') AS DOUBLE) AS p,
         TRY_CAST(json_extract(body, '$.properties.parameter.T2M_MAX."' || k || '"') AS DOUBLE) AS a,
         TRY_CAST(json_extract(body, '$.properties.parameter.T2M_MIN."' || k || '"') AS DOUBLE) AS b
  FROM k),
flat AS (
SELECT payload_id, station_code, fetched_at, year_month,
       CASE WHEN year_month % 100 BETWEEN 1 AND 12 AND year_month // 100 BETWEEN 1 AND 9999
            THEN make_date(CAST(year_month // 100 AS INT), CAST(year_month % 100 AS INT), 1) END AS month,
       CASE WHEN p <> -999.0 THEN p END AS precipitation_mm,
       CASE WHEN a <> -999.0 THEN a END AS temp_max_c,
       CASE WHEN b <> -999.0 THEN b END AS temp_min_c
FROM v WHERE year_month % 100 BETWEEN 1 AND 12
),
t AS (SELECT *, CASE WHEN regexp_full_match(year_month, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(year_month, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS v FROM climate_monthly),
workbook AS (SELECT station_code, CAST(trunc(v) AS BIGINT) AS year_month, 1 AS own, loaded_at AS seen,
             CASE WHEN NOT isnan(precipitation_mm) THEN precipitation_mm END AS precipitation_mm, CASE WHEN NOT isnan(temp_max_c) THEN temp_max_c END AS temp_max_c, CASE WHEN NOT isnan(temp_min_c) THEN temp_min_c END AS temp_min_c
             FROM t WHERE v - 100 * floor(v / 100) BETWEEN 1 AND 12),
both_sources AS (SELECT * FROM workbook UNION ALL SELECT station_code, year_month, 0, fetched_at, precipitation_mm, temp_max_c, temp_min_c FROM flat)
SELECT station_code, year_month, arg_max(precipitation_mm, {'o': own, 't': seen, 'v': precipitation_mm}) FILTER (WHERE precipitation_mm IS NOT NULL) AS precipitation_mm, arg_max(temp_max_c, {'o': own, 't': seen, 'v': temp_max_c}) FILTER (WHERE temp_max_c IS NOT NULL) AS temp_max_c, arg_max(temp_min_c, {'o': own, 't': seen, 'v': temp_min_c}) FILTER (WHERE temp_min_c IS NOT NULL) AS temp_min_c,
       CAST(CASE WHEN count(precipitation_mm) > 0 AND count(precipitation_mm) FILTER (WHERE own = 1) = 0 THEN 1 ELSE 0 END + CASE WHEN count(temp_max_c) > 0 AND count(temp_max_c) FILTER (WHERE own = 1) = 0 THEN 1 ELSE 0 END + CASE WHEN count(temp_min_c) > 0 AND count(temp_min_c) FILTER (WHERE own = 1) = 0 THEN 1 ELSE 0 END AS INT) AS from_payload
FROM both_sources GROUP BY 1, 2
