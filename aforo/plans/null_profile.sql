-- Null count of every laboratory column.
SELECT 'result_id' AS column_name, count(*) FILTER (WHERE result_id IS NULL) AS nulls FROM lab_results
UNION ALL SELECT 'sample_date', count(*) FILTER (WHERE sample_date IS NULL) FROM lab_results
UNION ALL SELECT 'station_code', count(*) FILTER (WHERE station_code IS NULL) FROM lab_results
UNION ALL SELECT 'water_body', count(*) FILTER (WHERE water_body IS NULL) FROM lab_results
UNION ALL SELECT 'municipality', count(*) FILTER (WHERE municipality IS NULL) FROM lab_results
UNION ALL SELECT 'parameter', count(*) FILTER (WHERE parameter IS NULL) FROM lab_results
UNION ALL SELECT 'result', count(*) FILTER (WHERE result IS NULL) FROM lab_results
UNION ALL SELECT 'unit', count(*) FILTER (WHERE unit IS NULL) FROM lab_results
UNION ALL SELECT 'lab', count(*) FILTER (WHERE lab IS NULL) FROM lab_results
