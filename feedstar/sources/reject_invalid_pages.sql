-- Landed bodies that are not JSON arrays, and array elements that are not objects.
SELECT fetched_at AS _ingested_at, page_name AS _page, CAST(NULL AS INTEGER) AS _pos, 'not_array' AS reason
FROM (SELECT DISTINCT * FROM landed_pages)
WHERE NOT coalesce(TRY(json_type(body)) = 'ARRAY', false)
UNION ALL
SELECT fetched_at, page_name, pos, 'not_object' FROM {_page_elements} WHERE json_type(element) <> 'OBJECT'
