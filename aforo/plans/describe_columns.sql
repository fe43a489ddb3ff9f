-- Summary statistics of tap-water pH and residual chlorine.
WITH l AS (SELECT 'ph' AS column_name, ph AS x FROM tap_samples UNION ALL SELECT 'residual_chlorine', residual_chlorine FROM tap_samples)
SELECT column_name, count(x) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM l GROUP BY 1
