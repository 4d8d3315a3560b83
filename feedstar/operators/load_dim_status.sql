-- The status dimension after adding new values with keys after the largest existing key.
SELECT status_key, status FROM star_status
UNION ALL
SELECT (SELECT coalesce(max(status_key), 0) FROM star_status) + rank, status FROM {_new_statuss}
