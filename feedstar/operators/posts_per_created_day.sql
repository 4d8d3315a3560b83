-- Posts per created date under the default selection.
SELECT created_date, count(*) AS post_count
FROM {enriched_posts}
WHERE created_date IS NOT NULL
GROUP BY created_date
ORDER BY created_date
