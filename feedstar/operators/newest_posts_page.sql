-- The first page of ten newest posts, each post from its first capture.
SELECT id, slug, title, owner_username, status, published_at
FROM {_first_captures}
ORDER BY published_at DESC NULLS LAST, id
LIMIT 10
