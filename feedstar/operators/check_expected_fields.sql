-- For each needed field, how many distinct captures hold the key, out of all distinct captures.
WITH docs AS (
    SELECT capture_id,
           CASE WHEN coalesce(TRY(json_type(doc)) = 'OBJECT', false) THEN TRY(json_keys(doc)) END AS keys
    FROM (SELECT DISTINCT capture_id, doc FROM post_captures)
)
SELECT f.field,
       CAST(count(*) FILTER (WHERE coalesce(list_contains(docs.keys, f.field), false)) AS BIGINT) AS docs_with_field,
       CAST((SELECT count(*) FROM docs) AS BIGINT) AS docs_total
FROM (VALUES ('id'), ('owner_id'), ('slug'), ('title'), ('status'), ('type'), ('source_url'), ('created_at'),
             ('updated_at'), ('published_at'), ('owner_username'), ('tabcoins'), ('tabcoins_credit'),
             ('tabcoins_debit'), ('children_deep_count')) f(field)
CROSS JOIN docs
GROUP BY f.field
