-- The ten best-selling items of every region and week. (DuckDB)
WITH current_lines AS (
    SELECT DISTINCT * FROM v_sales_txn_day
    WHERE txn_id IS NOT NULL AND item_id IS NOT NULL
    QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY txn_id, item_id)
),
regions AS (
    SELECT DISTINCT ON (loc_id) loc_id, region_id FROM v_region_loc
    WHERE region_id IS NOT NULL ORDER BY loc_id, snapshot_ts DESC, region_id
),
items AS (
    SELECT region_id, date_trunc('week', business_dt)::DATE AS week_start, item_id,
           round(coalesce(sum(sales_amount::DECIMAL(32, 8)), 0), 2)::DOUBLE AS sales_amount
    FROM current_lines LEFT JOIN regions USING (loc_id) GROUP BY ALL
)
SELECT region_id, week_start,
       (row_number() OVER (PARTITION BY region_id, week_start
                           ORDER BY sales_amount DESC, item_id))::INTEGER AS item_rank,
       item_id, sales_amount
FROM items QUALIFY item_rank <= 10
