-- Year by municipality count of non-null risk values, 0 where absent.
WITH y AS (SELECT DISTINCT year FROM water_risk), m AS (SELECT DISTINCT municipality FROM water_risk),
c AS (SELECT year, municipality, count(irca) AS n FROM water_risk GROUP BY 1, 2)
SELECT y.year, m.municipality, coalesce(c.n, 0) AS n FROM y CROSS JOIN m LEFT JOIN c ON c.year = y.year AND c.municipality = m.municipality
