-- Result text as a number: '<' and '>' removed, commas read as decimal points.
SELECT result_id, result, CASE WHEN regexp_full_match(replace(replace(replace(result, '<', ''), '>', ''), ',', '.'), '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') THEN CAST(regexp_extract(replace(replace(replace(result, '<', ''), '>', ''), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS value FROM lab_results
