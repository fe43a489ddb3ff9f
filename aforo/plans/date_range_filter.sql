-- Results sampled from 2015-01-01 to 2024-12-31.
WITH t AS (SELECT result_id, CAST(CASE WHEN regexp_full_match(sample_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(sample_date, '%Y-%m-%dT%H:%M:%S.%g') END AS DATE) AS sample_day FROM lab_results)
SELECT * FROM t WHERE sample_day BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'
