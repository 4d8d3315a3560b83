-- Every (UTC date, role rank, arrival) of a valid capture; roles rank created, updated, published.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS date, 0 AS role, _ingested_at, _page, _pos FROM {_valid_captures} a WHERE created_at IS NOT NULL
UNION ALL
SELECT CAST(timezone('UTC', updated_at) AS DATE), 1, _ingested_at, _page, _pos FROM {_valid_captures} b WHERE updated_at IS NOT NULL
UNION ALL
SELECT CAST(timezone('UTC', published_at) AS DATE), 2, _ingested_at, _page, _pos FROM {_valid_captures} c WHERE published_at IS NOT NULL
