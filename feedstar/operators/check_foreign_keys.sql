-- Non-null fact keys with no dimension row, with how many fact rows hold each.
SELECT 'author_key' AS fk_column, author_key AS key_value, count(*) AS row_count FROM star_post p
WHERE author_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM star_author d WHERE d.author_key = p.author_key) GROUP BY author_key
UNION ALL
SELECT 'created_date_key', created_date_key, count(*) FROM star_post p
WHERE created_date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM star_date d WHERE d.date_key = p.created_date_key) GROUP BY created_date_key
UNION ALL
SELECT 'published_date_key', published_date_key, count(*) FROM star_post p
WHERE published_date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM star_date d WHERE d.date_key = p.published_date_key) GROUP BY published_date_key
UNION ALL
SELECT 'updated_date_key', updated_date_key, count(*) FROM star_post p
WHERE updated_date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM star_date d WHERE d.date_key = p.updated_date_key) GROUP BY updated_date_key
UNION ALL
SELECT 'status_key', status_key, count(*) FROM star_post p
WHERE status_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM star_status d WHERE d.status_key = p.status_key) GROUP BY status_key
UNION ALL
SELECT 'type_key', type_key, count(*) FROM star_post p
WHERE type_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM star_type d WHERE d.type_key = p.type_key) GROUP BY type_key
