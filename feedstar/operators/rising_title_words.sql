-- The ten words of each month whose share of titles gained most on the calendar month before.
WITH posts AS (
    SELECT CAST(date_trunc('month', d.date) AS DATE) AS month, title
    FROM (SELECT DISTINCT * FROM star_post) p JOIN star_date d ON d.date_key = p.created_date_key
    WHERE title IS NOT NULL
), totals AS (SELECT month, count(*) AS posts FROM posts GROUP BY 1),
words AS (
    SELECT month, word, count(*) AS n
    FROM (SELECT month, unnest(list_distinct(regexp_extract_all(nfc_normalize(lower(title)), '\p{L}[\p{L}\p{M}]*'))) AS word FROM posts)
    GROUP BY 1, 2
), gains AS (
    SELECT w.month, w.word, w.n, t.posts, p.posts AS posts_before, coalesce(b.n, 0) AS n_before,
           CAST(w.n AS HUGEINT) * p.posts - CAST(coalesce(b.n, 0) AS HUGEINT) * t.posts AS gain
    FROM words w JOIN totals t ON t.month = w.month JOIN totals p ON p.month = w.month - INTERVAL 1 MONTH
    LEFT JOIN words b ON b.word = w.word AND b.month = p.month
)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY gain DESC, word) AS INTEGER) AS rank, word,
       n AS post_count, n / posts AS share, n_before / posts_before AS previous_share
FROM gains WHERE gain > 0 QUALIFY rank <= 10
