-- Risk rows of the four target municipalities as stored, by year.
SELECT * FROM water_risk WHERE municipality IN ('Montebajo, D.C.', 'Tamarí', 'Pueblo Ámbar', 'Cañaverde') ORDER BY year LIMIT 20000
