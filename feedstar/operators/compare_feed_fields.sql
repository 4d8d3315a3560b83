-- Per top-level field and JSON type, the stored captures and the items of waiting pages that hold it.
WITH docs AS (
    SELECT 'stored' AS side, doc FROM (SELECT DISTINCT capture_id, doc FROM post_captures)
    UNION ALL
    SELECT 'waiting', CAST(element AS VARCHAR) FROM {_page_elements} WHERE page_name NOT IN (SELECT _page FROM post_captures WHERE _page IS NOT NULL)
), fields AS (
    SELECT side, doc, unnest(list_distinct(json_keys(doc))) AS field FROM docs WHERE coalesce(TRY(json_type(doc)) = 'OBJECT', false)
), typed AS (
    SELECT side, field, json_type(doc, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS t FROM fields
)
SELECT field,
       CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
              WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) FILTER (side = 'stored') AS stored_count, count(*) FILTER (side = 'waiting') AS waiting_count
FROM typed GROUP BY 1, 2
