-- The first valid capture of each post id in arrival order.
SELECT * EXCLUDE (_nth)
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ingested_at, _page, _pos) AS _nth FROM {_valid_captures})
WHERE _nth = 1
