-- Fact rows appended by a daily load: landed items of new pages join the raw captures, then the star load runs.
WITH new_items AS {ingest_pages},
     post_captures AS (
         SELECT capture_id, doc, _ingested_at, _page, _pos, ingest_date FROM post_captures
         UNION ALL
         SELECT capture_id, doc, _ingested_at, _page, _pos, ingest_date FROM new_items
     )
SELECT * FROM {load_fact_post}
