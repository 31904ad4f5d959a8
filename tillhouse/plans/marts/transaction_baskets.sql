-- The totals of every transaction. (DuckDB)
WITH current_lines AS (
    SELECT DISTINCT * FROM v_sales_txn_day
    WHERE txn_id IS NOT NULL AND item_id IS NOT NULL
    QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY txn_id, item_id)
)
SELECT txn_id, min(txn_dt) AS txn_dt, min(business_dt)::DATE AS business_date,
       min(loc_id) AS loc_id, count(*) AS line_count, count(DISTINCT item_id) AS item_count,
       round(coalesce(sum(sales_amount::DECIMAL(32, 8)), 0), 2)::DOUBLE AS sales_amount,
       round(coalesce(sum(sales_quantity::DECIMAL(32, 8)), 0), 2)::DOUBLE AS sales_quantity,
       round(coalesce(sum(sales_cost::DECIMAL(32, 8)), 0), 2)::DOUBLE AS sales_cost,
       round(coalesce(sum(sales_discount::DECIMAL(32, 8)), 0), 2)::DOUBLE AS sales_discount,
       count(DISTINCT loc_id) < 2 AND count(DISTINCT txn_typ) < 2
           AND count(DISTINCT business_dt::DATE) < 2 AS consistent
FROM current_lines GROUP BY txn_id
