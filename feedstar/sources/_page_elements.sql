-- Every element of every distinct landed page whose body is a JSON array, with its 0-based index.
SELECT page_name, fetched_at, CAST(i - 1 AS INTEGER) AS pos, e AS element
FROM (
    SELECT page_name, fetched_at,
           unnest(json_extract(body, '$[*]')) AS e,
           generate_subscripts(json_extract(body, '$[*]'), 1) AS i
    FROM (SELECT DISTINCT * FROM landed_pages)
    WHERE coalesce(TRY(json_type(body)) = 'ARRAY', false)
)
