-- The newest hundred sales rows. (DuckDB)
SELECT * FROM v_sales_txn_day
ORDER BY snapshot_ts DESC, txn_dt DESC NULLS LAST, business_dt, txn_id, item_id, loc_id, txn_typ,
         sales_amount, sales_quantity, sales_cost, sales_discount
LIMIT 100
