-- Status, type and author name values at least one fact row resolves to.
SELECT 'status' AS facet, s.status AS value
FROM star_post p JOIN star_status s ON s.status_key = p.status_key WHERE s.status IS NOT NULL
UNION
SELECT 'type', t.type FROM star_post p JOIN star_type t ON t.type_key = p.type_key WHERE t.type IS NOT NULL
UNION
SELECT 'author', a.owner_username
FROM star_post p JOIN star_author a ON a.author_key = p.author_key WHERE a.owner_username IS NOT NULL
