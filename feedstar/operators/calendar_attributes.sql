-- Calendar fields of every UTC date carried by a staged capture in any date role.
SELECT date, year(date) AS year, month(date) AS month, strftime(date, '%B') AS month_name,
       day(date) AS day, strftime(date, '%A') AS weekday_name
FROM (
    SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS date
    FROM (
        SELECT created_at AS ts FROM {stage_posts} a
        UNION ALL SELECT updated_at FROM {stage_posts} b
        UNION ALL SELECT published_at FROM {stage_posts} c
    )
    WHERE ts IS NOT NULL
)
