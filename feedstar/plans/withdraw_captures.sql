-- Posts absent from star_post whose first valid capture landed in July 2024, with their first capture from other days.
WITH captures AS (
    SELECT v.id, v.capture_id, r.gone,
           row_number() OVER (PARTITION BY v.id ORDER BY _ingested_at, _page, _pos) AS nth,
           row_number() OVER (PARTITION BY v.id, r.gone ORDER BY _ingested_at, _page, _pos) AS nth_of_side
    FROM {_valid_captures} v
    JOIN (
        SELECT capture_id, coalesce(bool_or(ingest_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-31'), false) AS gone
        FROM post_captures GROUP BY 1
    ) r ON r.capture_id = v.capture_id
)
SELECT o.id, CASE WHEN n.id IS NULL THEN 'removed' ELSE 'replaced' END AS change,
       o.capture_id AS old_capture_id, n.capture_id AS new_capture_id
FROM captures o LEFT JOIN captures n ON n.id = o.id AND NOT n.gone AND n.nth_of_side = 1
WHERE o.nth = 1 AND o.gone AND NOT EXISTS (SELECT 1 FROM star_post e WHERE lower(e.id) = o.id)
