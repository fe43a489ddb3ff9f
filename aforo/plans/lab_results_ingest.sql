-- Results with a number and a sample time, detection limits marked.
WITH t AS (
  SELECT result_id, CASE WHEN regexp_full_match(sample_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(sample_date, '%Y-%m-%dT%H:%M:%S.%g') END AS sampled_at, station_code, water_body, municipality, parameter,
         nullif(regexp_extract(result, '^\s*([<>])', 1), '') AS qualifier,
         CASE WHEN regexp_full_match(translate(result, ',<>', '.'), '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(translate(result, ',<>', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS value, unit, lab
  FROM lab_results)
SELECT * FROM t WHERE value IS NOT NULL AND sampled_at IS NOT NULL
