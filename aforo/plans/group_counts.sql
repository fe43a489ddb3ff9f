-- Non-null pH values per municipality.
SELECT municipality, count(ph) AS n FROM tap_samples GROUP BY 1
