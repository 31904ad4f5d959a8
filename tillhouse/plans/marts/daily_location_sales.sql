-- Daily totals per location, with the trailing week. (DuckDB)
WITH current_lines AS (
    SELECT DISTINCT * FROM v_sales_txn_day
    WHERE txn_id IS NOT NULL AND item_id IS NOT NULL
    QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY txn_id, item_id)
),
days AS (
    SELECT loc_id, business_dt::DATE AS business_date, count(*) AS line_count,
           count(DISTINCT txn_id) AS txn_count,
           round(coalesce(sum(sales_amount::DECIMAL(32, 8)), 0), 2)::DOUBLE AS sales_amount,
           round(coalesce(sum(sales_quantity::DECIMAL(32, 8)), 0), 2)::DOUBLE AS sales_quantity,
           round(coalesce(sum(sales_cost::DECIMAL(32, 8)), 0), 2)::DOUBLE AS sales_cost,
           round(coalesce(sum(sales_discount::DECIMAL(32, 8)), 0), 2)::DOUBLE AS sales_discount
    FROM current_lines WHERE business_dt IS NOT NULL GROUP BY ALL
)
SELECT d.*,
       round(sum(e.sales_amount::DECIMAL(32, 8))
             FILTER (e.business_date > d.business_date - 7), 2)::DOUBLE AS amount_7d,
       max(e.sales_amount) FILTER (e.business_date = d.business_date - 7) AS amount_week_ago
FROM days d
JOIN days e ON e.loc_id IS NOT DISTINCT FROM d.loc_id
    AND e.business_date BETWEEN d.business_date - 7 AND d.business_date
GROUP BY ALL
