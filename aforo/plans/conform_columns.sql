-- Laboratory columns under standard names.
SELECT sample_date AS obs_date, water_body AS stream, municipality, parameter, result FROM lab_results
