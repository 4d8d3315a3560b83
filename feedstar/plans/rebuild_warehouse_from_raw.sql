-- The whole fact after one load over all raw captures into empty star tables.
WITH star_date AS (SELECT * FROM star_date WHERE false),
     star_author AS (SELECT * FROM star_author WHERE false),
     star_status AS (SELECT * FROM star_status WHERE false),
     star_type AS (SELECT * FROM star_type WHERE false),
     star_post AS (SELECT * FROM star_post WHERE false)
SELECT * FROM {load_fact_post}
