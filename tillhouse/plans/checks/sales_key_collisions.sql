-- Different pairs of ids with the same digits. (DuckDB)
WITH pairs AS (
    SELECT txn_id, item_id, txn_id::VARCHAR || item_id::VARCHAR AS match_key,
           min(snapshot_ts) AS first_seen_ts
    FROM v_sales_txn_day GROUP BY txn_id, item_id
)
SELECT txn_id, item_id, match_key, pair_count, first_seen_ts
FROM pairs JOIN (SELECT match_key, count(*) AS pair_count FROM pairs GROUP BY ALL) USING (match_key)
WHERE pair_count > 1
