-- Missing daily volumes carried forward, leading gaps filled from the first value.
WITH d AS (SELECT DISTINCT * FROM reservoir_daily),
typed AS (SELECT CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(obs_date, 1, 10), '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(obs_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(obs_date, 1, 10), '%Y/%m/%d') AS DATE) END AS day, reservoir_code, reservoir_name, region, useful_volume, capacity FROM d),
res AS (SELECT * FROM typed WHERE day IS NOT NULL)
SELECT reservoir_code, day,
       coalesce(last_value(useful_volume IGNORE NULLS) OVER (PARTITION BY reservoir_code ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(useful_volume IGNORE NULLS) OVER (PARTITION BY reservoir_code ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS volume
FROM res
