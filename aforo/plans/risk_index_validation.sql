-- Each official risk level of a year beside the tap water of its municipalities.
WITH taps AS (
  SELECT trim(translate(upper(municipality), 'ÁÉÍÓÚ', 'AEIOU')) AS name, year(CASE WHEN regexp_full_match(sampled_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}') THEN try_strptime(sampled_at, '%Y-%m-%dT%H:%M:%S.%g') END) AS year, avg(ph) AS ph, avg(residual_chlorine) AS chlorine
  FROM tap_samples GROUP BY 1, 2),
rated AS (SELECT *, trim(translate(upper(municipality), 'ÁÉÍÓÚ', 'AEIOU')) AS name FROM water_risk WHERE trim(municipality) <> '#TODOS')
SELECT r.year, r.risk_level, count(*) AS municipalities, count(t.name) AS sampled, avg(r.irca) AS irca, avg(t.ph) AS ph, avg(t.chlorine) AS chlorine
FROM rated r LEFT JOIN taps t ON t.name = r.name AND t.year = r.year GROUP BY 1, 2
