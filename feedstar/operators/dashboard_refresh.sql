-- Every dashboard report for the default selection, one row per report line.
SELECT 'created_day' AS report, strftime(created_date, '%Y-%m-%d') AS label, post_count, CAST(NULL AS DOUBLE) AS share
FROM {posts_per_created_day} a
UNION ALL
SELECT 'published_day', strftime(published_date, '%Y-%m-%d'), post_count, NULL FROM {posts_per_published_day} b
UNION ALL
SELECT 'top_authors', owner_username, post_count, NULL FROM {top_authors} c
UNION ALL
SELECT 'status', status, post_count, share FROM {status_share} d
UNION ALL
SELECT 'type', type, post_count, NULL FROM {posts_per_type} e
