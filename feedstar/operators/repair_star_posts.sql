-- The fact once per post; lost authors come from the post's captures, other keys without a row become null.
WITH authors AS (SELECT lower(owner_id) AS owner_id, min(author_key) AS author_key FROM star_author GROUP BY 1),
claimed AS (
    SELECT c.id, a.author_key FROM {_valid_captures} c JOIN authors a USING (owner_id)
    QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY _ingested_at, _page, _pos) = 1
)
SELECT p.id, coalesce(a.author_key, c.author_key) AS author_key,
       d1.date_key AS created_date_key, d2.date_key AS published_date_key, d3.date_key AS updated_date_key,
       s.status_key, t.type_key, slug, title, tabcoins, tabcoins_credit, tabcoins_debit, children_count, source_url, _ingested_at
FROM (SELECT DISTINCT * FROM star_post) p
LEFT JOIN star_author a ON a.author_key = p.author_key
LEFT JOIN claimed c ON c.id = lower(p.id)
LEFT JOIN star_date d1 ON d1.date_key = created_date_key
LEFT JOIN star_date d2 ON d2.date_key = published_date_key
LEFT JOIN star_date d3 ON d3.date_key = updated_date_key
LEFT JOIN star_status s ON s.status_key = p.status_key
LEFT JOIN star_type t ON t.type_key = p.type_key
