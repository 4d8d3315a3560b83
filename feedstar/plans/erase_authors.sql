-- Rows of the author with the smallest key and of the author's posts, in the raw store, the fact and the dimension.
WITH authors AS (
    SELECT author_key, lower(owner_id) AS owner_id FROM star_author
    WHERE lower(owner_id) = (SELECT lower(arg_min(owner_id, author_key)) FROM star_author)
), owned AS (
    SELECT id FROM {normalize_ids} WHERE owner_id IN (SELECT owner_id FROM authors) AND id IS NOT NULL
    UNION
    SELECT lower(id) FROM star_post WHERE author_key IN (SELECT author_key FROM authors) AND id IS NOT NULL
)
SELECT 'post_captures' AS table_name, capture_id AS row_id, count(*) AS row_count
FROM post_captures JOIN {normalize_ids} k USING (capture_id)
WHERE k.owner_id IN (SELECT owner_id FROM authors) OR k.id IN (SELECT id FROM owned)
GROUP BY 2
UNION ALL
SELECT 'star_post', id, count(*) FROM star_post WHERE lower(id) IN (SELECT id FROM owned) GROUP BY 2
UNION ALL
SELECT 'star_author', CAST(author_key AS VARCHAR), count(*) FROM star_author WHERE lower(owner_id) IN (SELECT owner_id FROM authors) GROUP BY 2
