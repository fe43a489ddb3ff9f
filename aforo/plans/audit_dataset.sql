-- One-row audit of the raw river feed.
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(9 AS INT) AS columns,
       CAST(count(*) FILTER (WHERE reading_id IS NULL) + count(*) FILTER (WHERE station_code IS NULL) + count(*) FILTER (WHERE latitude IS NULL)
          + count(*) FILTER (WHERE longitude IS NULL) + count(*) FILTER (WHERE value IS NULL) + count(*) FILTER (WHERE observed_at IS NULL)
          + count(*) FILTER (WHERE unit IS NULL) + count(*) FILTER (WHERE sensor IS NULL) + count(*) FILTER (WHERE received_at IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM river_readings)) AS BIGINT) AS duplicate_rows
FROM river_readings
