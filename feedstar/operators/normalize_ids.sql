-- Post and owner ids lower-cased, one row per capture.
SELECT capture_id, lower(id) AS id, lower(owner_id) AS owner_id FROM {scan_raw_documents}
