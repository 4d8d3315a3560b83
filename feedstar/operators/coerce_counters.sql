-- Each capture's four counters: the text and the whole number it gives.
SELECT capture_id, field, text, COALESCE(CASE WHEN regexp_full_match(regexp_replace(text, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CASE WHEN regexp_matches(regexp_replace(text, '^\s+|\s+$', '', 'g'), '[eE]') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(text, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) ELSE TRY_CAST(TRY_CAST(regexp_replace(regexp_replace(text, '^\s+|\s+$', '', 'g'), '\.\d*$', '') AS HUGEINT) AS BIGINT) END END, 0) AS value
FROM (
    SELECT capture_id, 'tabcoins' AS field, tabcoins AS text FROM {scan_raw_documents} a
    UNION ALL SELECT capture_id, 'tabcoins_credit', tabcoins_credit FROM {scan_raw_documents} b
    UNION ALL SELECT capture_id, 'tabcoins_debit', tabcoins_debit FROM {scan_raw_documents} c
    UNION ALL SELECT capture_id, 'children_deep_count', children_deep_count FROM {scan_raw_documents} d
)
