-- status values absent from star_status, ranked by their first capture.
SELECT status, row_number() OVER (ORDER BY _ingested_at, _page, _pos) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY status ORDER BY _ingested_at, _page, _pos) AS _nth FROM {_valid_captures} WHERE status IS NOT NULL) n
WHERE _nth = 1 AND NOT EXISTS (SELECT 1 FROM star_status s WHERE s.status = n.status)
