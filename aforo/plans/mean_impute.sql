-- Monthly volumes still missing after seasonal filling take the reservoir's overall mean.
WITH d AS (SELECT DISTINCT * FROM reservoir_daily),
typed AS (SELECT CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(obs_date, 1, 10), '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(obs_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(obs_date, 1, 10), '%Y/%m/%d') AS DATE) END AS day, reservoir_code, reservoir_name, region, useful_volume, capacity FROM d),
res AS (SELECT * FROM typed WHERE day IS NOT NULL),
obs AS (SELECT reservoir_code, CAST(date_trunc('month', day) AS DATE) AS month, avg(useful_volume) AS observed FROM res GROUP BY 1, 2),
codes AS (SELECT DISTINCT reservoir_code FROM res),
spine AS (SELECT reservoir_code, CAST(unnest(generate_series(DATE '2015-01-01', DATE '2026-03-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM codes),
j AS (SELECT s.reservoir_code, s.month, o.observed FROM spine s LEFT JOIN obs o USING (reservoir_code, month)),
seasonal AS (SELECT reservoir_code, month, observed,
                    coalesce(observed, avg(observed) OVER (PARTITION BY reservoir_code, month(month))) AS volume FROM j)
SELECT reservoir_code, month, coalesce(volume, avg(volume) OVER (PARTITION BY reservoir_code)) AS volume FROM seasonal
