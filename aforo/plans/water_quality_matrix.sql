-- Gap-free monthly means of the target river's ten most sampled parameters.
WITH rows AS (SELECT 'ALTAVERDE' AS body, parameter, result, sample_date FROM lab_results WHERE contains(upper(water_body), 'ALTAVERDE')),
cnt AS (SELECT body, parameter, count(*) AS n FROM rows GROUP BY 1, 2),
top AS (SELECT body, parameter FROM (SELECT *, row_number() OVER (PARTITION BY body ORDER BY n DESC, parameter) AS r FROM cnt) WHERE r <= 10),
typed AS (SELECT r.body, r.parameter, CASE WHEN regexp_full_match(r.sample_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(r.sample_date, '%Y-%m-%dT%H:%M:%S.%g') END AS ts, CASE WHEN regexp_full_match(r.result, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(r.result, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS v FROM rows r JOIN top USING (body, parameter)),
per_ts AS (SELECT body, parameter, ts, avg(v) AS v FROM typed WHERE ts IS NOT NULL GROUP BY 1, 2, 3),
monthly AS (SELECT body, parameter, CAST(date_trunc('month', ts) AS DATE) AS month, avg(v) AS v FROM per_ts GROUP BY 1, 2, 3 HAVING avg(v) IS NOT NULL),
bounds AS (SELECT body, min(month) AS lo, max(month) AS hi FROM monthly GROUP BY 1),
params AS (SELECT DISTINCT body, parameter FROM monthly),
spine AS (SELECT p.body, p.parameter, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM params p JOIN bounds b USING (body)),
d AS (SELECT s.body, s.parameter, s.month, year(s.month) * 12 + month(s.month) AS i, m.v FROM spine s LEFT JOIN monthly m USING (body, parameter, month)),
n AS (SELECT *,
        last_value(CASE WHEN v IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY body, parameter ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS i0,
        last_value(v IGNORE NULLS) OVER (PARTITION BY body, parameter ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
        first_value(CASE WHEN v IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY body, parameter ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS i1,
        first_value(v IGNORE NULLS) OVER (PARTITION BY body, parameter ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1
      FROM d),
panel AS (SELECT body, last_day(month) AS month_end, parameter, coalesce(v, CASE WHEN i1 > i0 THEN v0 + (v1 - v0) * (i - i0) / (i1 - i0) END, v0, v1) AS value FROM n)
SELECT month_end, parameter, value FROM panel
