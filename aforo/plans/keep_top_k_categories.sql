-- Results whose parameter is among the ten most frequent.
WITH top AS (SELECT parameter FROM lab_results GROUP BY 1 ORDER BY count(*) DESC, parameter LIMIT 10)
SELECT result_id, parameter FROM lab_results WHERE parameter IN (SELECT parameter FROM top)
