-- Control totals of the sales view. (DuckDB)
SELECT snapshot_ts, txn_typ, count(*) AS line_count, count(DISTINCT txn_id) AS txn_count,
       coalesce(max(txn_id) FILTER (txn_id >= 0), 0) AS max_txn_id,
       round(coalesce(sum(sales_amount::DECIMAL(32, 8)), 0), 2)::DOUBLE AS sales_amount
FROM v_sales_txn_day
GROUP BY snapshot_ts, txn_typ
