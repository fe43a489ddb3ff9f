-- Annual mean pH and residual chlorine over all tap samples.
WITH annual AS (
  SELECT year, avg(ph) AS ph_mean, avg(residual_chlorine) AS chlorine_mean
  FROM (SELECT CAST(year(CASE WHEN regexp_full_match(sampled_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(sampled_at, '%Y-%m-%dT%H:%M:%S.%g') END) AS INT) AS year, ph, residual_chlorine FROM tap_samples) WHERE year IS NOT NULL GROUP BY 1)
SELECT * FROM annual
