-- Staged captures that pass every check, with post and owner ids in lower case.
SELECT * REPLACE (lower(id) AS id, lower(owner_id) AS owner_id)
FROM {stage_posts}
WHERE id IS NOT NULL AND regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
  AND (owner_id IS NULL OR regexp_full_match(owner_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
  AND tabcoins BETWEEN -2147483648 AND 2147483647
  AND tabcoins_credit BETWEEN -2147483648 AND 2147483647
  AND tabcoins_debit BETWEEN -2147483648 AND 2147483647
  AND children_deep_count BETWEEN -2147483648 AND 2147483647
