-- Clean climate rows with the regional total's mean volume for their month.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(year_month, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(year_month, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS v FROM climate_monthly),
clean AS (SELECT station_code, CAST(trunc(v) AS BIGINT) AS year_month,
                 CASE WHEN NOT isnan(precipitation_mm) THEN precipitation_mm END AS precipitation_mm
          FROM t WHERE v - 100 * floor(v / 100) BETWEEN 1 AND 12),
r AS (SELECT CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(obs_date, 1, 10), '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(obs_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(obs_date, 1, 10), '%Y/%m/%d') AS DATE) END AS day, useful_volume FROM reservoir_daily WHERE reservoir_code = 'AGG-R00-000'),
vol AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, avg(useful_volume) AS volume FROM r WHERE day IS NOT NULL GROUP BY 1)
SELECT c.station_code, c.year_month, c.precipitation_mm, vol.volume
FROM clean c LEFT JOIN vol ON vol.month = make_date(CAST(c.year_month // 100 AS INT), CAST(c.year_month % 100 AS INT), 1)
