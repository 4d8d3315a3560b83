-- Named owners absent from star_author, with the name of their first naming capture, ranked by it.
SELECT owner_id, owner_username, row_number() OVER (ORDER BY _ingested_at, _page, _pos) AS rank
FROM (
    SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY _ingested_at, _page, _pos) AS _nth
    FROM {_valid_captures}
    WHERE owner_id IS NOT NULL AND owner_username IS NOT NULL
) n
WHERE _nth = 1 AND NOT EXISTS (SELECT 1 FROM star_author a WHERE lower(a.owner_id) = n.owner_id)
