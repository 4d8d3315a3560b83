-- The date dimension after adding new dates with keys after the largest existing key.
SELECT date_key, date, year, month, month_name, day, weekday_name FROM star_date
UNION ALL
SELECT (SELECT coalesce(max(date_key), 0) FROM star_date) + rank, date,
       CAST(year(date) AS INTEGER), CAST(month(date) AS INTEGER), strftime(date, '%B'),
       CAST(day(date) AS INTEGER), strftime(date, '%A')
FROM {_new_dates}
