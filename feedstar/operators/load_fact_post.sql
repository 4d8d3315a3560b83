-- Fact rows of posts absent from star_post, from their first capture, keyed against the loaded dimensions.
WITH dd AS {load_dim_date}, da AS {load_dim_author}, ds AS {load_dim_status}, dt AS {load_dim_type}
SELECT f.id, a.author_key,
       c.date_key AS created_date_key, p.date_key AS published_date_key, u.date_key AS updated_date_key,
       s.status_key, t.type_key, f.slug, f.title,
       CAST(f.tabcoins AS INTEGER) AS tabcoins, CAST(f.tabcoins_credit AS INTEGER) AS tabcoins_credit,
       CAST(f.tabcoins_debit AS INTEGER) AS tabcoins_debit, CAST(f.children_deep_count AS INTEGER) AS children_count,
       f.source_url, f._ingested_at
FROM {_first_captures} f
LEFT JOIN da a ON lower(a.owner_id) = f.owner_id
LEFT JOIN dd c ON c.date = CAST(timezone('UTC', f.created_at) AS DATE)
LEFT JOIN dd p ON p.date = CAST(timezone('UTC', f.published_at) AS DATE)
LEFT JOIN dd u ON u.date = CAST(timezone('UTC', f.updated_at) AS DATE)
LEFT JOIN ds s ON s.status = f.status
LEFT JOIN dt t ON t.type = f.type
WHERE NOT EXISTS (SELECT 1 FROM star_post e WHERE lower(e.id) = f.id)
