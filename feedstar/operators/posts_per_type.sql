-- Posts per type under the default selection.
SELECT type, count(*) AS post_count FROM {enriched_posts} GROUP BY type ORDER BY type
