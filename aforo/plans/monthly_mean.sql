-- Sparse monthly count and mean pH and chlorine per municipality.
WITH t AS (SELECT municipality, CAST(date_trunc('month', CASE WHEN regexp_full_match(sampled_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(sampled_at, '%Y-%m-%dT%H:%M:%S.%g') END) AS DATE) AS month, ph, residual_chlorine FROM tap_samples)
SELECT municipality, month, count(*) AS n, avg(ph) AS ph_mean, avg(residual_chlorine) AS chlorine_mean FROM t WHERE month IS NOT NULL GROUP BY 1, 2
