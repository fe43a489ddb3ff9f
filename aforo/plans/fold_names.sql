-- Each stored municipality name with its folded form.
SELECT municipality, translate(upper(municipality), 'ÁÉÍÓÚ', 'AEIOU') AS folded FROM (SELECT DISTINCT municipality FROM water_risk)
