-- Posts per author name under the default selection.
SELECT owner_username, count(*) AS post_count FROM {enriched_posts} GROUP BY owner_username ORDER BY owner_username
