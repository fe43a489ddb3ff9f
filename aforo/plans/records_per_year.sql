-- Result rows per parseable sample year.
WITH t AS (SELECT CAST(year(CASE WHEN regexp_full_match(sample_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(sample_date, '%Y-%m-%dT%H:%M:%S.%g') END) AS INT) AS year FROM lab_results)
SELECT year, count(*) AS n FROM t WHERE year IS NOT NULL GROUP BY 1
