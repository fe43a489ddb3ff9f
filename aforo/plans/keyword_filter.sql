-- Results whose folded water body contains the target river's name.
SELECT result_id, water_body, parameter, result FROM lab_results WHERE contains(translate(upper(water_body), 'ÁÉÍÓÚ', 'AEIOU'), 'RIO ALTAVERDE')
