-- Raw rows for the object items of landed pages not yet in the raw store.
SELECT substr(sha256(_page || '/' || CAST(_pos AS VARCHAR)), 1, 24) AS capture_id, doc, _ingested_at, _page, _pos,
       current_date AS ingest_date
FROM {parse_page_items} i
WHERE NOT EXISTS (SELECT 1 FROM post_captures r WHERE r._page = i._page)
