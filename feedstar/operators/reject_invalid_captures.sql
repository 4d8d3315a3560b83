-- Invalid staged captures with the first reason that applies.
SELECT capture_id, _ingested_at, _page, _pos, reason
FROM (
    SELECT *,
        CASE
            WHEN id IS NULL OR NOT regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'bad_id'
            WHEN owner_id IS NOT NULL AND NOT regexp_full_match(owner_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'bad_owner_id'
            WHEN tabcoins NOT BETWEEN -2147483648 AND 2147483647
              OR tabcoins_credit NOT BETWEEN -2147483648 AND 2147483647
              OR tabcoins_debit NOT BETWEEN -2147483648 AND 2147483647
              OR children_deep_count NOT BETWEEN -2147483648 AND 2147483647 THEN 'counter_out_of_range'
        END AS reason
    FROM {stage_posts}
)
WHERE reason IS NOT NULL
