-- Each status's count and share of the selected posts.
SELECT status, post_count, CAST(post_count AS DOUBLE) / sum(post_count) OVER () AS share
FROM {posts_per_status}
ORDER BY status
