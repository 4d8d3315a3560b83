-- Non-empty timestamp texts that the lenient parse turns into null.
SELECT capture_id, field, value
FROM (
    SELECT capture_id, 'created_at' AS field, created_at AS value FROM {scan_raw_documents} a
    UNION ALL SELECT capture_id, 'updated_at', updated_at FROM {scan_raw_documents} b
    UNION ALL SELECT capture_id, 'published_at', published_at FROM {scan_raw_documents} c
)
WHERE value IS NOT NULL AND value <> '' AND (CASE WHEN regexp_full_match(value, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(CASE WHEN regexp_full_match(value, '\d{4}-\d{2}-\d{2}') THEN value || 'T00:00:00Z' WHEN regexp_matches(value, '(Z|[+-]\d{2}:\d{2})$') THEN value ELSE value || 'Z' END AS TIMESTAMPTZ) END) IS NULL
