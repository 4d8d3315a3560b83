-- Stored authors whose latest naming capture gives another name than the stored one.
WITH latest AS (
    SELECT owner_id,
           last(owner_username ORDER BY _ingested_at, _page, _pos) AS latest_name,
           max(_ingested_at) AS renamed_at,
           last(capture_id ORDER BY _ingested_at, _page, _pos) AS capture_id
    FROM {_valid_captures}
    WHERE owner_id IS NOT NULL AND owner_username IS NOT NULL
    GROUP BY owner_id
)
SELECT l.owner_id, a.owner_username AS stored_name, l.latest_name, l.renamed_at, l.capture_id
FROM latest l JOIN star_author a ON lower(a.owner_id) = l.owner_id
WHERE l.latest_name <> a.owner_username
