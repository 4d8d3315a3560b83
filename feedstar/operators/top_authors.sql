-- The ten author names with the most posts; ties by name.
SELECT owner_username, post_count FROM {posts_per_author} ORDER BY post_count DESC, owner_username LIMIT 10
