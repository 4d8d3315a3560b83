-- Staged values outside their column's domain, one row per capture and column.
SELECT capture_id, 'id' AS column_name, id AS value FROM {stage_posts} s1
WHERE id IS NULL OR NOT regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION ALL
SELECT capture_id, 'owner_id', owner_id FROM {stage_posts} s2
WHERE owner_id IS NOT NULL AND NOT regexp_full_match(owner_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION ALL
SELECT capture_id, 'tabcoins', CAST(tabcoins AS VARCHAR) FROM {stage_posts} s3
WHERE tabcoins NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT capture_id, 'tabcoins_credit', CAST(tabcoins_credit AS VARCHAR) FROM {stage_posts} s4
WHERE tabcoins_credit NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT capture_id, 'tabcoins_debit', CAST(tabcoins_debit AS VARCHAR) FROM {stage_posts} s5
WHERE tabcoins_debit NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT capture_id, 'children_deep_count', CAST(children_deep_count AS VARCHAR) FROM {stage_posts} s6
WHERE children_deep_count NOT BETWEEN -2147483648 AND 2147483647
