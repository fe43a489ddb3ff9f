-- Each index year and calendar month with its month-end date.
SELECT source, yr, CAST(m AS INT) AS month, last_day(make_date(yr, CAST(m AS INT), 1)) AS month_end
FROM index_wide, range(1, 13) r(m)
