-- The ten most frequent parameters with their row counts.
WITH c AS (SELECT parameter, count(*) AS n FROM lab_results GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, parameter) AS INT) AS rank, parameter, n FROM c ORDER BY n DESC, parameter LIMIT 10
