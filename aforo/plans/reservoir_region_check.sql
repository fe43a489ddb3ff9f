-- Per region and day with a regional total: the total against the sum of its single reservoirs.
WITH d AS (SELECT DISTINCT * FROM reservoir_daily),
t AS (SELECT CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(obs_date, 1, 10), '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(obs_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(obs_date, 1, 10), '%Y/%m/%d') AS DATE) END AS day, reservoir_code, region, useful_volume FROM d),
res AS (SELECT * FROM t WHERE day IS NOT NULL),
totals AS (SELECT region, day, min(reservoir_code) AS total_code, avg(useful_volume) AS total_volume FROM res WHERE reservoir_code LIKE 'AGG-%' GROUP BY 1, 2),
singles AS (SELECT region, day, sum(useful_volume) AS singles_volume, count(*) AS singles, count(*) FILTER (WHERE useful_volume IS NULL) AS singles_missing
            FROM res WHERE reservoir_code NOT LIKE 'AGG-%' GROUP BY 1, 2)
SELECT t.region, t.day, t.total_code, t.total_volume, s.singles_volume,
       CAST(coalesce(s.singles, 0) AS BIGINT) AS singles, CAST(coalesce(s.singles_missing, 0) AS BIGINT) AS singles_missing,
       round(t.total_volume - s.singles_volume, 3) AS difference,
       coalesce(abs(t.total_volume - s.singles_volume) / nullif(abs(t.total_volume), 0) <= 1e-6 AND s.singles_missing = 0, false) AS consistent
FROM totals t LEFT JOIN singles s USING (region, day)
