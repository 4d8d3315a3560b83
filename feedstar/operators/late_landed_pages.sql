-- Raw pages stored on a later UTC day than they were captured.
SELECT _page, _ingested_at, ingest_date,
       CAST(datediff('day', CAST(timezone('UTC', _ingested_at) AS DATE), ingest_date) AS INTEGER) AS days_late,
       count(DISTINCT capture_id) AS captures
FROM post_captures
GROUP BY _page, _ingested_at, ingest_date
HAVING datediff('day', CAST(timezone('UTC', _ingested_at) AS DATE), ingest_date) > 0
