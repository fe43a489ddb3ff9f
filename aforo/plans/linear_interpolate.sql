-- Missing daily volumes filled linearly by row position per reservoir; ends nearest.
WITH d AS (SELECT DISTINCT * FROM reservoir_daily),
typed AS (SELECT CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(obs_date, 1, 10), '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(obs_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(obs_date, 1, 10), '%Y/%m/%d') AS DATE) END AS day, reservoir_code, reservoir_name, region, useful_volume, capacity FROM d),
res AS (SELECT * FROM typed WHERE day IS NOT NULL),
p AS (SELECT reservoir_code, day, useful_volume AS v, row_number() OVER (PARTITION BY reservoir_code ORDER BY day) AS i FROM res),
n AS (SELECT *,
        last_value(CASE WHEN v IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY reservoir_code ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS i0,
        last_value(v IGNORE NULLS) OVER (PARTITION BY reservoir_code ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
        first_value(CASE WHEN v IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY reservoir_code ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS i1,
        first_value(v IGNORE NULLS) OVER (PARTITION BY reservoir_code ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1
      FROM p)
SELECT reservoir_code, day, coalesce(v, CASE WHEN i1 > i0 THEN v0 + (v1 - v0) * (i - i0) / (i1 - i0) END, v0, v1) AS volume FROM n
