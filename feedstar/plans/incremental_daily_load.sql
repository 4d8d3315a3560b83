-- Facts that a load appends after an earlier one has loaded the captures stored before 2024-12-20.
WITH new_items AS {ingest_pages},
     every_capture AS (
         SELECT capture_id, doc, _ingested_at, _page, _pos, ingest_date FROM post_captures
         UNION ALL
         SELECT capture_id, doc, _ingested_at, _page, _pos, ingest_date FROM new_items
     ),
     earlier AS (SELECT * FROM post_captures WHERE ingest_date < DATE '2024-12-20'),
     earlier_date AS (WITH post_captures AS (SELECT * FROM earlier) SELECT * FROM {load_dim_date}),
     earlier_author AS (WITH post_captures AS (SELECT * FROM earlier) SELECT * FROM {load_dim_author}),
     earlier_status AS (WITH post_captures AS (SELECT * FROM earlier) SELECT * FROM {load_dim_status}),
     earlier_type AS (WITH post_captures AS (SELECT * FROM earlier) SELECT * FROM {load_dim_type}),
     earlier_post AS (
         WITH post_captures AS (SELECT * FROM earlier) SELECT * FROM {load_fact_post}
         UNION ALL BY NAME SELECT * FROM star_post
     )
SELECT * FROM (
    WITH post_captures AS (SELECT * FROM every_capture), star_date AS (SELECT * FROM earlier_date),
         star_author AS (SELECT * FROM earlier_author), star_status AS (SELECT * FROM earlier_status),
         star_type AS (SELECT * FROM earlier_type), star_post AS (SELECT * FROM earlier_post)
    SELECT * FROM {load_fact_post}
)
