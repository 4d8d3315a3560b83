-- type values absent from star_type, ranked by their first capture.
SELECT type, row_number() OVER (ORDER BY _ingested_at, _page, _pos) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY type ORDER BY _ingested_at, _page, _pos) AS _nth FROM {_valid_captures} WHERE type IS NOT NULL) n
WHERE _nth = 1 AND NOT EXISTS (SELECT 1 FROM star_type s WHERE s.type = n.type)
