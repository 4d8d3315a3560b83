-- Rows each step of one first daily load reads, ingests, rejects, stages and adds.
WITH new_items AS {ingest_pages},
     pages_read AS (
         SELECT count(DISTINCT page_name) AS n FROM landed_pages l
         WHERE NOT EXISTS (SELECT 1 FROM post_captures r WHERE r._page = l.page_name)
     ),
     page_rejects AS {reject_invalid_pages},
     post_captures AS (
         SELECT capture_id, doc, _ingested_at, _page, _pos, ingest_date FROM post_captures
         UNION ALL
         SELECT capture_id, doc, _ingested_at, _page, _pos, ingest_date FROM new_items
     )
SELECT step, CAST(row_count AS BIGINT) AS row_count FROM (
    SELECT 'pages_read' AS step, (SELECT n FROM pages_read) AS row_count
    UNION ALL SELECT 'items_ingested', (SELECT count(*) FROM new_items)
    UNION ALL SELECT 'pages_rejected', (SELECT count(*) FROM page_rejects WHERE _pos IS NULL)
    UNION ALL SELECT 'items_rejected', (SELECT count(*) FROM page_rejects WHERE _pos IS NOT NULL)
    UNION ALL SELECT 'captures_staged', (SELECT count(*) FROM {stage_posts} s)
    UNION ALL SELECT 'captures_rejected', (SELECT count(*) FROM {reject_invalid_captures} r)
    UNION ALL SELECT 'dates_added', (SELECT count(*) FROM {_new_dates} d)
    UNION ALL SELECT 'authors_added', (SELECT count(*) FROM {_new_authors} a)
    UNION ALL SELECT 'statuses_added', (SELECT count(*) FROM {_new_statuss} st)
    UNION ALL SELECT 'types_added', (SELECT count(*) FROM {_new_types} ty)
    UNION ALL SELECT 'facts_added', (SELECT count(*) FROM {load_fact_post} f)
)
