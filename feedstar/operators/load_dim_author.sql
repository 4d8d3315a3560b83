-- The author dimension after adding new owners with keys after the largest existing key.
SELECT author_key, owner_id, owner_username FROM star_author
UNION ALL
SELECT (SELECT coalesce(max(author_key), 0) FROM star_author) + rank, owner_id, owner_username FROM {_new_authors}
