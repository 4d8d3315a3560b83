-- Every capture typed: ISO timestamps to UTC instants (else null), counters truncated to whole numbers (else 0).
SELECT
    capture_id, id, owner_id, slug, title, status, type, source_url,
    CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}') THEN created_at || 'T00:00:00Z' WHEN regexp_matches(created_at, '(Z|[+-]\d{2}:\d{2})$') THEN created_at ELSE created_at || 'Z' END AS TIMESTAMPTZ) END AS created_at,
    CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}') THEN updated_at || 'T00:00:00Z' WHEN regexp_matches(updated_at, '(Z|[+-]\d{2}:\d{2})$') THEN updated_at ELSE updated_at || 'Z' END AS TIMESTAMPTZ) END AS updated_at,
    CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN TRY_CAST(CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}') THEN published_at || 'T00:00:00Z' WHEN regexp_matches(published_at, '(Z|[+-]\d{2}:\d{2})$') THEN published_at ELSE published_at || 'Z' END AS TIMESTAMPTZ) END AS published_at,
    owner_username,
    COALESCE(CASE WHEN regexp_full_match(regexp_replace(tabcoins, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CASE WHEN regexp_matches(regexp_replace(tabcoins, '^\s+|\s+$', '', 'g'), '[eE]') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(tabcoins, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) ELSE TRY_CAST(TRY_CAST(regexp_replace(regexp_replace(tabcoins, '^\s+|\s+$', '', 'g'), '\.\d*$', '') AS HUGEINT) AS BIGINT) END END, 0) AS tabcoins,
    COALESCE(CASE WHEN regexp_full_match(regexp_replace(tabcoins_credit, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CASE WHEN regexp_matches(regexp_replace(tabcoins_credit, '^\s+|\s+$', '', 'g'), '[eE]') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(tabcoins_credit, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) ELSE TRY_CAST(TRY_CAST(regexp_replace(regexp_replace(tabcoins_credit, '^\s+|\s+$', '', 'g'), '\.\d*$', '') AS HUGEINT) AS BIGINT) END END, 0) AS tabcoins_credit,
    COALESCE(CASE WHEN regexp_full_match(regexp_replace(tabcoins_debit, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CASE WHEN regexp_matches(regexp_replace(tabcoins_debit, '^\s+|\s+$', '', 'g'), '[eE]') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(tabcoins_debit, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) ELSE TRY_CAST(TRY_CAST(regexp_replace(regexp_replace(tabcoins_debit, '^\s+|\s+$', '', 'g'), '\.\d*$', '') AS HUGEINT) AS BIGINT) END END, 0) AS tabcoins_debit,
    COALESCE(CASE WHEN regexp_full_match(regexp_replace(children_deep_count, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CASE WHEN regexp_matches(regexp_replace(children_deep_count, '^\s+|\s+$', '', 'g'), '[eE]') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(children_deep_count, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) ELSE TRY_CAST(TRY_CAST(regexp_replace(regexp_replace(children_deep_count, '^\s+|\s+$', '', 'g'), '\.\d*$', '') AS HUGEINT) AS BIGINT) END END, 0) AS children_deep_count,
    _ingested_at, _page, _pos
FROM {scan_raw_documents}
