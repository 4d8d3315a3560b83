-- Posts, distinct authors and counter sums of the selected posts, for every subset of month, type and status.
SELECT month AS created_month, type, status, count(*) AS post_count, count(DISTINCT author_key) AS author_count,
       CAST(sum(tabcoins) AS BIGINT) AS tabcoins, CAST(sum(tabcoins_credit) AS BIGINT) AS tabcoins_credit,
       CAST(sum(tabcoins_debit) AS BIGINT) AS tabcoins_debit, CAST(sum(children_count) AS BIGINT) AS children_count
FROM (SELECT *, CAST(date_trunc('month', created_date) AS DATE) AS month FROM {enriched_posts})
GROUP BY CUBE (month, type, status)
HAVING count(*) > 0 AND (grouping(month) = 1 OR month IS NOT NULL)
