-- One row per valid payload and month key (last two digits 01..12) with the three measures; fill value -999 as null.
WITH p AS (SELECT payload_id, station_code, body FROM climate_payloads WHERE json_valid(body)),
k AS (
  SELECT payload_id, station_code, body,
         unnest(list_distinct(list_concat(
           coalesce(json_keys(body, '$.properties.parameter.PRECTOTCORR'), []),
           coalesce(json_keys(body, '$.properties.parameter.T2M_MAX'), []),
           coalesce(json_keys(body, '$.properties.parameter.T2M_MIN'), [])))) AS k
  FROM p),
v AS (
  SELECT payload_id, station_code, TRY_CAST(k AS BIGINT) AS year_month,
         TRY_CAST(json_extract(body, '$.properties.parameter.PRECTOTCORR."' || k || '"') AS DOUBLE) AS p,
         TRY_CAST(json_extract(body, '$.properties.parameter.T2M_MAX."' || k || '"') AS DOUBLE) AS a,
         TRY_CAST(json_extract(body, '$.properties.parameter.T2M_MIN."' || k || '"') AS DOUBLE) AS b
  FROM k)
SELECT payload_id, station_code, year_month,
       CASE WHEN year_month % 100 BETWEEN 1 AND 12 AND year_month // 100 BETWEEN 1 AND 9999
            THEN make_date(CAST(year_month // 100 AS INT), CAST(year_month % 100 AS INT), 1) END AS month,
       CASE WHEN p <> -999.0 THEN p END AS precipitation_mm,
       CASE WHEN a <> -999.0 THEN a END AS temp_max_c,
       CASE WHEN b <> -999.0 THEN b END AS temp_min_c
FROM v WHERE year_month % 100 BETWEEN 1 AND 12
