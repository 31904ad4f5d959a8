-- Every delivered sales line in the work table's types. (DuckDB)
SELECT txn_dt::DATE AS txn_dt, business_dt::DATE AS business_dt, txn_id, item_id, loc_id, txn_typ,
       sales_amount, round(sales_quantity)::BIGINT AS sales_quantity, sales_cost, sales_discount,
       snapshot_ts AS loaded_ts
FROM v_sales_txn_day
WHERE coalesce(length(txn_typ), 0) <= 5
