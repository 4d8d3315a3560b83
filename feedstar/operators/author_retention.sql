-- Per cohort month and later month, the cohort's authors who created a post, and their share.
WITH active AS (
    SELECT DISTINCT author_key, CAST(date_trunc('month', d.date) AS DATE) AS month
    FROM star_post p JOIN star_date d ON d.date_key = p.created_date_key
    WHERE author_key IN (SELECT author_key FROM star_author)
), cohorts AS (SELECT author_key, min(month) AS cohort_month FROM active GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS author_count,
       count(*) / (SELECT count(*) FROM cohorts s WHERE s.cohort_month = c.cohort_month) AS share
FROM active JOIN cohorts c USING (author_key) GROUP BY 1, 2, month
