-- Every item, keyed in order of first appearance. (DuckDB)
SELECT row_number() OVER (ORDER BY min(snapshot_ts), item_id) AS item_key, item_id,
       min(snapshot_ts) AS first_seen_ts, max(snapshot_ts) AS last_seen_ts,
       min(business_dt)::DATE AS first_sold, max(business_dt)::DATE AS last_sold,
       max(snapshot_ts) = (SELECT max(snapshot_ts) FROM v_sales_txn_day) AS is_current
FROM v_sales_txn_day WHERE item_id IS NOT NULL GROUP BY item_id
