-- Owners new to the author dimension named in two or more ways.
SELECT owner_id, first(owner_username ORDER BY _ingested_at, _page, _pos) AS first_name, count(DISTINCT owner_username) AS name_count
FROM {_valid_captures} v
WHERE owner_id IS NOT NULL AND owner_username IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM star_author a WHERE lower(a.owner_id) = v.owner_id)
GROUP BY owner_id
HAVING count(DISTINCT owner_username) >= 2
