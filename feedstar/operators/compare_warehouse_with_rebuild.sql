-- Every value of the stored fact that differs from the one a load of all raw captures into empty tables gives.
WITH stored AS (
    SELECT p.id, c.date AS created_date, b.date AS published_date, u.date AS updated_date, lower(a.owner_id) AS owner_id,
           a.owner_username, s.status, t.type, slug, title, source_url, tabcoins, tabcoins_credit, tabcoins_debit, children_count
    FROM (SELECT DISTINCT * FROM star_post) p
    LEFT JOIN star_date c ON c.date_key = p.created_date_key
    LEFT JOIN star_date b ON b.date_key = p.published_date_key
    LEFT JOIN star_date u ON u.date_key = p.updated_date_key
    LEFT JOIN star_author a ON a.author_key = p.author_key
    LEFT JOIN star_status s ON s.status_key = p.status_key
    LEFT JOIN star_type t ON t.type_key = p.type_key
), named AS (
    WITH star_author AS (SELECT * FROM star_author WHERE false) SELECT owner_id, owner_username FROM {_new_authors}
), rebuilt AS (
    SELECT f.id, CAST(timezone('UTC', created_at) AS DATE) AS created_date, CAST(timezone('UTC', published_at) AS DATE) AS published_date,
           CAST(timezone('UTC', updated_at) AS DATE) AS updated_date, n.owner_id, n.owner_username, status, type, slug, title, source_url,
           tabcoins, tabcoins_credit, tabcoins_debit, children_deep_count AS children_count
    FROM {_first_captures} f LEFT JOIN named n ON n.owner_id = f.owner_id
), names AS (SELECT unnest(['created_date', 'published_date', 'updated_date', 'owner_id', 'owner_username', 'status', 'type', 'slug', 'title', 'source_url', 'tabcoins', 'tabcoins_credit', 'tabcoins_debit', 'children_count']) AS column_name),
long_stored AS (SELECT id, column_name, json_extract_string(to_json(s), '$.' || column_name) AS value FROM stored s, names),
long_rebuilt AS (SELECT id, column_name, json_extract_string(to_json(r), '$.' || column_name) AS value FROM rebuilt r, names)
SELECT id, column_name, l.value AS stored_value, r.value AS rebuilt_value
FROM long_stored l JOIN long_rebuilt r USING (id, column_name) WHERE l.value IS DISTINCT FROM r.value
UNION ALL
SELECT id, 'id', id, NULL FROM stored WHERE id NOT IN (SELECT id FROM rebuilt)
UNION ALL
SELECT id, 'id', NULL, id FROM rebuilt WHERE id NOT IN (SELECT id FROM stored)
