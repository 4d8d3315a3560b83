-- Every name an owner has carried: the stored one first, then the captured ones in order, equal neighbours merged.
WITH captured AS (
    SELECT owner_id, owner_username, _ingested_at AS since FROM {_valid_captures}
    WHERE owner_id IS NOT NULL AND owner_username IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY owner_id, _ingested_at ORDER BY _page DESC, _pos DESC) = 1
), stored AS (
    SELECT lower(owner_id) AS owner_id, arg_min(owner_username, author_key) AS owner_username, CAST(NULL AS TIMESTAMPTZ) AS since
    FROM star_author GROUP BY 1
), changes AS (
    SELECT * FROM (SELECT * FROM captured UNION ALL BY NAME SELECT * FROM stored)
    QUALIFY owner_username IS DISTINCT FROM lag(owner_username) OVER (PARTITION BY owner_id ORDER BY since NULLS FIRST)
)
SELECT owner_id, row_number() OVER w AS version, owner_username, since AS valid_from, lead(since) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY owner_id ORDER BY since NULLS FIRST)
