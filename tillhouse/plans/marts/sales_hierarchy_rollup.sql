-- Sales and margin from location up to the total. (DuckDB)
WITH current_lines AS (
    SELECT DISTINCT * FROM v_sales_txn_day
    WHERE txn_id IS NOT NULL AND item_id IS NOT NULL
    QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY txn_id, item_id)
),
regions AS (
    SELECT DISTINCT ON (loc_id) loc_id, region_id FROM v_region_loc
    WHERE region_id IS NOT NULL ORDER BY loc_id, snapshot_ts DESC, region_id
),
districts AS (
    SELECT DISTINCT ON (loc_id) loc_id, district_id FROM v_district_loc
    WHERE district_id IS NOT NULL ORDER BY loc_id, snapshot_ts DESC, district_id
)
SELECT CASE WHEN grouping(loc_id) = 0 THEN 'location' WHEN grouping(district_id) = 0 THEN 'district'
            WHEN grouping(region_id) = 0 THEN 'region' ELSE 'total' END AS grain,
       region_id, district_id, loc_id, count(*) AS line_count, count(DISTINCT txn_id) AS txn_count,
       round(coalesce(sum(sales_amount::DECIMAL(32, 8)), 0), 2)::DOUBLE AS sales_amount,
       round(coalesce(sum(sales_amount::DECIMAL(32, 8) - sales_cost::DECIMAL(32, 8)), 0), 2)::DOUBLE
           AS margin
FROM current_lines LEFT JOIN regions USING (loc_id) LEFT JOIN districts USING (loc_id)
GROUP BY ROLLUP (region_id, district_id, loc_id)
HAVING count(*) > 0
