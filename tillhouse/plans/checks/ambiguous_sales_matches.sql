-- Sales lines that several rows of the next snapshot would update. (DuckDB)
WITH numbered AS MATERIALIZED (
    SELECT *, txn_id::VARCHAR || item_id::VARCHAR AS match_key, row_number() OVER () AS row_no,
           dense_rank() OVER (ORDER BY snapshot_ts) AS step
    FROM v_sales_txn_day WHERE coalesce(length(txn_typ), 0) <= 5
)
SELECT s.snapshot_ts, t.match_key, t.txn_id, t.item_id, count(*) AS changed_matches
FROM numbered t JOIN numbered s ON s.step = t.step + 1 AND s.match_key = t.match_key
WHERE s.txn_dt::DATE <> t.txn_dt::DATE OR s.business_dt::DATE <> t.business_dt::DATE
   OR s.loc_id <> t.loc_id OR s.txn_typ <> t.txn_typ OR s.sales_amount <> t.sales_amount
   OR round(s.sales_quantity) <> round(t.sales_quantity) OR s.sales_cost <> t.sales_cost
   OR s.sales_discount <> t.sales_discount
GROUP BY t.row_no, s.snapshot_ts, t.match_key, t.txn_id, t.item_id
HAVING count(*) > 1
