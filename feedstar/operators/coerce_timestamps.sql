-- Each capture's timestamp fields whose key the document holds: the text and the UTC instant it gives.
SELECT capture_id, field, text, CASE WHEN regexp_full_match(text, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(CASE WHEN regexp_full_match(text, '\d{4}-\d{2}-\d{2}') THEN text || 'T00:00:00Z' WHEN regexp_matches(text, '(Z|[+-]\d{2}:\d{2})$') THEN text ELSE text || 'Z' END AS TIMESTAMPTZ) END AS value
FROM (
    SELECT capture_id, f.field,
           CASE WHEN is_object THEN TRY(json_extract_string(doc, '$.' || f.field)) END AS text,
           is_object AND list_contains(TRY(json_keys(doc)), f.field) AS present
    FROM (
        SELECT DISTINCT capture_id, doc, coalesce(TRY(json_type(doc)) = 'OBJECT', false) AS is_object
        FROM post_captures
    ) d
    CROSS JOIN (VALUES ('created_at'), ('updated_at'), ('published_at')) f(field)
)
WHERE present
