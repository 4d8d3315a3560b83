-- One record per object element of a landed JSON-array page.
SELECT page_name AS _page, pos AS _pos, fetched_at AS _ingested_at, CAST(element AS VARCHAR) AS doc
FROM {_page_elements}
WHERE json_type(element) = 'OBJECT'
