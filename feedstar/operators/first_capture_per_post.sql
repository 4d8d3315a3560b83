-- Per post: its first capture, how many captures it has, and the span of their capture times.
SELECT id,
       first(capture_id ORDER BY _ingested_at, _page, _pos) AS capture_id,
       count(*) AS capture_count,
       min(_ingested_at) AS first_ingested_at,
       max(_ingested_at) AS last_ingested_at
FROM {_valid_captures}
GROUP BY id
