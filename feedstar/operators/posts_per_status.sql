-- Posts per status under the default selection.
SELECT status, count(*) AS post_count FROM {enriched_posts} GROUP BY status ORDER BY status
