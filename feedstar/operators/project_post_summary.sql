-- The eight-column summary of each post from its first valid capture.
SELECT id, slug, title, owner_username, created_at,
       CAST(tabcoins AS INTEGER) AS tabcoins, CAST(children_deep_count AS INTEGER) AS children_deep_count, _ingested_at
FROM {_first_captures}
