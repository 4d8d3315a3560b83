-- Dates absent from star_date, ranked by first (role, arrival).
SELECT date, row_number() OVER (ORDER BY role, _ingested_at, _page, _pos) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY role, _ingested_at, _page, _pos) AS _nth FROM {_date_occurrences}) o
WHERE _nth = 1 AND NOT EXISTS (SELECT 1 FROM star_date d WHERE d.date = o.date)
