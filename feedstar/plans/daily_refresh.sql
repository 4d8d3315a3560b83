-- Posts per creation day over the warehouse after a daily load.
WITH new_items AS {ingest_pages},
     post_captures AS (
         SELECT capture_id, doc, _ingested_at, _page, _pos, ingest_date FROM post_captures
         UNION ALL
         SELECT capture_id, doc, _ingested_at, _page, _pos, ingest_date FROM new_items
     ),
     loaded_dates AS {load_dim_date},
     loaded_authors AS {load_dim_author},
     loaded_statuses AS {load_dim_status},
     loaded_types AS {load_dim_type},
     new_facts AS {load_fact_post},
     star_date AS (SELECT * FROM loaded_dates),
     star_author AS (SELECT * FROM loaded_authors),
     star_status AS (SELECT * FROM loaded_statuses),
     star_type AS (SELECT * FROM loaded_types),
     star_post AS (SELECT * FROM star_post UNION ALL SELECT * FROM new_facts)
SELECT * FROM {posts_per_created_day}
