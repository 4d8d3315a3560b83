-- Posts per updated date under the default selection.
SELECT updated_date, count(*) AS post_count
FROM {enriched_posts}
WHERE updated_date IS NOT NULL
GROUP BY updated_date
ORDER BY updated_date
