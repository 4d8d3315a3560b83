-- Per post, the status and counters of its latest valid capture.
SELECT id,
       last(capture_id ORDER BY _ingested_at, _page, _pos) AS capture_id,
       last(status ORDER BY _ingested_at, _page, _pos) AS status,
       CAST(last(tabcoins ORDER BY _ingested_at, _page, _pos) AS INTEGER) AS tabcoins,
       CAST(last(tabcoins_credit ORDER BY _ingested_at, _page, _pos) AS INTEGER) AS tabcoins_credit,
       CAST(last(tabcoins_debit ORDER BY _ingested_at, _page, _pos) AS INTEGER) AS tabcoins_debit,
       CAST(last(children_deep_count ORDER BY _ingested_at, _page, _pos) AS INTEGER) AS children_deep_count,
       max(_ingested_at) AS _ingested_at,
       count(*) AS capture_count
FROM {_valid_captures}
GROUP BY id
