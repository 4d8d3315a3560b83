-- Distinct (owner, name) pairs named by valid captures.
SELECT owner_id, owner_username, count(*) AS capture_count, min(_ingested_at) AS first_ingested_at
FROM {_valid_captures}
WHERE owner_id IS NOT NULL AND owner_username IS NOT NULL
GROUP BY owner_id, owner_username
