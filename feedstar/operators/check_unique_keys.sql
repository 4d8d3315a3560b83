-- Duplicate keys, and null primary keys, of the star tables.
SELECT 'star_post' AS table_name, 'id' AS key_column, id AS key_value, count(*) AS row_count,
       CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS problem
FROM star_post GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'star_date', 'date_key', CAST(date_key AS VARCHAR), count(*), CASE WHEN date_key IS NULL THEN 'null' ELSE 'duplicate' END
FROM star_date GROUP BY date_key HAVING date_key IS NULL OR count(*) > 1
UNION ALL
SELECT 'star_author', 'author_key', CAST(author_key AS VARCHAR), count(*), CASE WHEN author_key IS NULL THEN 'null' ELSE 'duplicate' END
FROM star_author GROUP BY author_key HAVING author_key IS NULL OR count(*) > 1
UNION ALL
SELECT 'star_status', 'status_key', CAST(status_key AS VARCHAR), count(*), CASE WHEN status_key IS NULL THEN 'null' ELSE 'duplicate' END
FROM star_status GROUP BY status_key HAVING status_key IS NULL OR count(*) > 1
UNION ALL
SELECT 'star_type', 'type_key', CAST(type_key AS VARCHAR), count(*), CASE WHEN type_key IS NULL THEN 'null' ELSE 'duplicate' END
FROM star_type GROUP BY type_key HAVING type_key IS NULL OR count(*) > 1
UNION ALL
SELECT 'star_date', 'date', strftime(date, '%Y-%m-%d'), count(*), 'duplicate'
FROM star_date GROUP BY date HAVING date IS NOT NULL AND count(*) > 1
UNION ALL
SELECT 'star_author', 'owner_id', owner_id, count(*), 'duplicate'
FROM star_author GROUP BY owner_id HAVING owner_id IS NOT NULL AND count(*) > 1
UNION ALL
SELECT 'star_status', 'status', status, count(*), 'duplicate'
FROM star_status GROUP BY status HAVING status IS NOT NULL AND count(*) > 1
UNION ALL
SELECT 'star_type', 'type', type, count(*), 'duplicate'
FROM star_type GROUP BY type HAVING type IS NOT NULL AND count(*) > 1
