-- Parameters ranked by correlation of per-timestamp means with dissolved oxygen; top six and bottom five.
WITH typed AS (SELECT parameter, CASE WHEN regexp_full_match(sample_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(sample_date, '%Y-%m-%dT%H:%M:%S.%g') END AS ts, CASE WHEN regexp_full_match(result, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(result, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS v FROM lab_results),
per_ts AS (SELECT ts, parameter, avg(v) AS v FROM typed WHERE ts IS NOT NULL GROUP BY 1, 2 HAVING avg(v) IS NOT NULL),
tgt AS (SELECT ts, v AS t FROM per_ts WHERE parameter = 'OXIGENO DISUELTO (OD)'),
c AS (SELECT p.parameter,
             CASE WHEN regr_count(t, v) >= 2 AND regr_sxx(t, v) > 0 AND regr_syy(t, v) > 0
                  THEN greatest(-1.0, least(1.0, regr_sxy(t, v) / sqrt(regr_sxx(t, v) * regr_syy(t, v)))) END AS r
      FROM per_ts p JOIN tgt USING (ts) GROUP BY 1),
d AS (SELECT parameter, CASE WHEN parameter = 'OXIGENO DISUELTO (OD)' THEN 1.0 ELSE r END AS r FROM c WHERE r IS NOT NULL),
ranked AS (SELECT parameter, r, row_number() OVER (ORDER BY round(r, 12) DESC, parameter) AS rank, count(*) OVER () AS n FROM d)
SELECT parameter, 'top' AS position, CAST(rank AS INT) AS rank, r FROM ranked WHERE rank <= 6
UNION ALL
SELECT parameter, 'bottom', CAST(rank AS INT), r FROM ranked WHERE rank > n - 5
