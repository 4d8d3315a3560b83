-- Every input a strict load must refuse, as (kind, ref, detail).
SELECT CASE WHEN _pos IS NULL THEN 'page_not_array' ELSE 'item_not_object' END AS kind, _page AS ref,
       CAST(_pos AS VARCHAR) AS detail
FROM {reject_invalid_pages} a
UNION ALL
SELECT 'invalid_capture', capture_id, reason FROM {reject_invalid_captures} b
UNION ALL
SELECT 'null_timestamp', capture_id, field
FROM (
    SELECT capture_id, 'created_at' AS field FROM {_valid_captures} c WHERE created_at IS NULL
    UNION ALL SELECT capture_id, 'updated_at' FROM {_valid_captures} d WHERE updated_at IS NULL
    UNION ALL SELECT capture_id, 'published_at' FROM {_valid_captures} e WHERE published_at IS NULL
)
UNION ALL
SELECT 'owner_name_conflict', owner_id, NULL FROM {new_owner_name_conflicts} f
UNION ALL
SELECT 'field_absent', field, NULL FROM {check_expected_fields} g WHERE docs_with_field = 0
