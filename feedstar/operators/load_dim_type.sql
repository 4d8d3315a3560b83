-- The type dimension after adding new values with keys after the largest existing key.
SELECT type_key, type FROM star_type
UNION ALL
SELECT (SELECT coalesce(max(type_key), 0) FROM star_type) + rank, type FROM {_new_types}
