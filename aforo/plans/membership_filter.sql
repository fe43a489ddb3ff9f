-- Raw daily rows of two regional totals, matched on the trimmed code.
SELECT * FROM reservoir_daily WHERE trim(reservoir_code) IN ('AGG-R00-000', 'AGG-R00-001')
