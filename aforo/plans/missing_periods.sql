-- Years absent per matched target municipality spelling, within the span of all matched spellings.
WITH matched AS (
  SELECT municipality, year FROM water_risk
  WHERE contains(translate(upper(municipality), 'ÁÉÍÓÚ', 'AEIOU'), 'MONTEBAJO') OR contains(translate(upper(municipality), 'ÁÉÍÓÚ', 'AEIOU'), 'TAMARI')
     OR contains(translate(upper(municipality), 'ÁÉÍÓÚ', 'AEIOU'), 'PUEBLO AMBAR') OR contains(translate(upper(municipality), 'ÁÉÍÓÚ', 'AEIOU'), 'CAÑAVERDE')),
names AS (SELECT DISTINCT municipality FROM matched),
span AS (SELECT CAST(unnest(range(min(year), max(year) + 1)) AS INT) AS year FROM matched)
SELECT n.municipality, s.year FROM names n CROSS JOIN span s
WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.municipality = n.municipality AND m.year = s.year)
