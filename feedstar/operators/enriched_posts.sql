-- Distinct fact rows with every dimension attribute, keeping rows with a status, a type and an author name.
SELECT p.*,
       c.date AS created_date, c.year AS created_year, c.month AS created_month, c.month_name AS created_month_name,
       c.day AS created_day, c.weekday_name AS created_weekday_name,
       b.date AS published_date, b.year AS published_year, b.month AS published_month,
       b.month_name AS published_month_name, b.day AS published_day, b.weekday_name AS published_weekday_name,
       u.date AS updated_date, u.year AS updated_year, u.month AS updated_month, u.month_name AS updated_month_name,
       u.day AS updated_day, u.weekday_name AS updated_weekday_name,
       a.owner_id, a.owner_username, s.status, t.type
FROM (SELECT DISTINCT * FROM star_post) p
LEFT JOIN star_date c ON c.date_key = p.created_date_key
LEFT JOIN star_date b ON b.date_key = p.published_date_key
LEFT JOIN star_date u ON u.date_key = p.updated_date_key
LEFT JOIN star_author a ON a.author_key = p.author_key
LEFT JOIN star_status s ON s.status_key = p.status_key
LEFT JOIN star_type t ON t.type_key = p.type_key
WHERE s.status IS NOT NULL AND t.type IS NOT NULL AND a.owner_username IS NOT NULL
