-- Month start, year and month of year of each sample date.
WITH t AS (SELECT result_id, CASE WHEN regexp_full_match(sample_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(sample_date, '%Y-%m-%dT%H:%M:%S.%g') END AS ts FROM lab_results)
SELECT result_id, CAST(date_trunc('month', ts) AS DATE) AS month, CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month_of_year FROM t
