-- Numeric columns of the risk table scaled to [0, 1], nulls as 0.
WITH f AS (SELECT municipality, department, CAST(year AS DOUBLE) AS y, coalesce(irca, 0) AS i, risk_level, CAST(sample_count AS DOUBLE) AS c FROM water_risk),
r AS (SELECT min(y) y0, max(y) y1, min(i) i0, max(i) i1, min(c) c0, max(c) c1 FROM f)
SELECT municipality, department,
       CASE WHEN y1 > y0 THEN (y - y0) / (y1 - y0) ELSE 0.0 END AS year,
       CASE WHEN i1 > i0 THEN (i - i0) / (i1 - i0) ELSE 0.0 END AS irca,
       risk_level,
       CASE WHEN c1 > c0 THEN (c - c0) / (c1 - c0) ELSE 0.0 END AS sample_count
FROM f, r
