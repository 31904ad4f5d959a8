-- The newest snapshot of v_sales_txn_day as it is staged. (DuckDB)
SELECT txn_dt, business_dt, txn_id, item_id, loc_id, txn_typ, sales_amount,
       round(sales_quantity)::BIGINT AS sales_quantity, sales_cost, sales_discount
FROM v_sales_txn_day
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM v_sales_txn_day)
  AND coalesce(length(txn_typ), 0) <= 5
