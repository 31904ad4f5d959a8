-- The lines that each snapshot inserted, updated or deleted. (DuckDB)
WITH steps AS (
    SELECT snapshot_ts,
           lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS previous_ts,
           lead(snapshot_ts) OVER (ORDER BY snapshot_ts) AS next_ts
    FROM (SELECT DISTINCT snapshot_ts FROM v_sales_txn_day)
),
contents AS (
    SELECT snapshot_ts, txn_id, item_id,
           list_sort(list((txn_dt, business_dt, loc_id, txn_typ, sales_amount, sales_quantity,
                           sales_cost, sales_discount))) AS content,
           round(coalesce(sum(sales_amount::DECIMAL(32, 8)), 0), 2)::DOUBLE AS amount
    FROM (SELECT DISTINCT * FROM v_sales_txn_day WHERE txn_id IS NOT NULL AND item_id IS NOT NULL)
    GROUP BY ALL
),
earlier AS (
    SELECT next_ts AS snapshot_ts, txn_id, item_id, content, amount
    FROM contents JOIN steps USING (snapshot_ts) WHERE next_ts IS NOT NULL
)
SELECT snapshot_ts, txn_id, item_id,
       CASE WHEN b.content IS NULL THEN 'insert' WHEN a.content IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       b.amount AS amount_before, a.amount AS amount_after
FROM contents a FULL JOIN earlier b USING (snapshot_ts, txn_id, item_id)
WHERE a.content IS DISTINCT FROM b.content
