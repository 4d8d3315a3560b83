-- Per post and UTC capture day, the day's last status and counters, and the change since the previous snapshot.
WITH daily AS (
    SELECT id, CAST(timezone('UTC', _ingested_at) AS DATE) AS snapshot_date,
           arg_max(struct_pack(s := status, t := tabcoins, c := tabcoins_credit, d := tabcoins_debit, n := children_deep_count),
                   struct_pack(a := _ingested_at, b := _page, c := _pos)) AS l,
           count(*) AS capture_count
    FROM {_valid_captures} GROUP BY ALL
)
SELECT id, snapshot_date, l.s AS status, CAST(l.t AS INTEGER) AS tabcoins, CAST(l.c AS INTEGER) AS tabcoins_credit,
       CAST(l.d AS INTEGER) AS tabcoins_debit, CAST(l.n AS INTEGER) AS children_count, capture_count,
       l.t - lag(l.t) OVER (PARTITION BY id ORDER BY snapshot_date) AS tabcoins_change
FROM daily
