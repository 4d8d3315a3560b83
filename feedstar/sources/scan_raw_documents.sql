-- The fifteen needed item fields as text, one row per capture; non-object documents give nulls.
SELECT
    capture_id,
    CASE WHEN is_object THEN TRY(json_extract_string(doc, '$.id')) END AS id,
    CASE WHEN is_object THEN TRY(json_extract_string(doc, '$.owner_id')) END AS owner_id,
    CASE WHEN is_object THEN TRY(json_extract_string(doc, '$.slug')) END AS slug,
    CASE WHEN is_object THEN TRY(json_extract_string(doc, '$.title')) END AS title,
    CASE WHEN is_object THEN TRY(json_extract_string(doc, '$.status')) END AS status,
    CASE WHEN is_object THEN TRY(json_extract_string(doc, '$.type')) END AS type,
    CASE WHEN is_object THEN TRY(json_extract_string(doc, '$.source_url')) END AS source_url,
    CASE WHEN is_object THEN TRY(json_extract_string(doc, '$.created_at')) END AS created_at,
    CASE WHEN is_object THEN TRY(json_extract_string(doc, '$.updated_at')) END AS updated_at,
    CASE WHEN is_object THEN TRY(json_extract_string(doc, '$.published_at')) END AS published_at,
    CASE WHEN is_object THEN TRY(json_extract_string(doc, '$.owner_username')) END AS owner_username,
    CASE WHEN is_object THEN TRY(json_extract_string(doc, '$.tabcoins')) END AS tabcoins,
    CASE WHEN is_object THEN TRY(json_extract_string(doc, '$.tabcoins_credit')) END AS tabcoins_credit,
    CASE WHEN is_object THEN TRY(json_extract_string(doc, '$.tabcoins_debit')) END AS tabcoins_debit,
    CASE WHEN is_object THEN TRY(json_extract_string(doc, '$.children_deep_count')) END AS children_deep_count,
    _ingested_at,
    _page,
    _pos
FROM (
    SELECT DISTINCT capture_id, doc, _ingested_at, _page, _pos,
           coalesce(TRY(json_type(doc)) = 'OBJECT', false) AS is_object
    FROM post_captures
)
