-- Monthly means of the means per sample time, with and without detection limits.
WITH r AS (
  SELECT trim(translate(upper(water_body), 'ÁÉÍÓÚ', 'AEIOU')) AS body, trim(parameter) AS parameter, station_code,
         CASE WHEN regexp_full_match(sample_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(sample_date, '%Y-%m-%dT%H:%M:%S.%g') END AS ts, CASE WHEN regexp_full_match(translate(result, ',<>', '.'), '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(translate(result, ',<>', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS v,
         contains(result, '<') OR contains(result, '>') AS is_limit
  FROM lab_results),
k AS (SELECT * FROM r WHERE body IS NOT NULL AND ts IS NOT NULL AND v IS NOT NULL),
p AS (SELECT body, parameter, ts, count(*) AS n, count(*) FILTER (WHERE is_limit) AS l, avg(v) AS v, avg(v) FILTER (WHERE NOT is_limit) AS w
      FROM k GROUP BY 1, 2, 3)
SELECT body, parameter, CAST(date_trunc('month', ts) AS DATE) AS month, CAST(sum(n) AS BIGINT) AS results, CAST(sum(l) AS BIGINT) AS limits,
       avg(v) AS value, avg(w) AS value_without_limits
FROM p GROUP BY 1, 2, 3
