-- The raw store with each capture once and unchanged.
SELECT DISTINCT capture_id, doc, _ingested_at, _page, _pos, ingest_date FROM post_captures
