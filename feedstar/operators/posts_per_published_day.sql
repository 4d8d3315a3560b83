-- Posts per published date under the default selection.
SELECT published_date, count(*) AS post_count
FROM {enriched_posts}
WHERE published_date IS NOT NULL
GROUP BY published_date
ORDER BY published_date
