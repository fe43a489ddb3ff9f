-- Distinct parameter names as stored.
SELECT DISTINCT parameter FROM lab_results
