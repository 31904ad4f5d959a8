-- Every current line with its location's five parents. (DuckDB)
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
),
channels AS (
    SELECT DISTINCT ON (loc_id) loc_id, channel_id FROM v_channel_loc
    WHERE channel_id IS NOT NULL ORDER BY loc_id, snapshot_ts DESC, channel_id
),
areas AS (
    SELECT DISTINCT ON (loc_id) loc_id, area_id FROM v_area_tr
    WHERE area_id IS NOT NULL ORDER BY loc_id, snapshot_ts DESC, area_id
),
orgs AS (
    SELECT DISTINCT ON (loc_id) loc_id, org_id FROM v_org_loc
    WHERE org_id IS NOT NULL ORDER BY loc_id, snapshot_ts DESC, org_id
)
SELECT business_dt::DATE AS business_date, txn_id, item_id, loc_id, region_id, district_id,
       channel_id, area_id, org_id, txn_typ, sales_amount, sales_quantity, sales_cost,
       sales_discount
FROM current_lines
LEFT JOIN regions USING (loc_id)
LEFT JOIN districts USING (loc_id)
LEFT JOIN channels USING (loc_id)
LEFT JOIN areas USING (loc_id)
LEFT JOIN orgs USING (loc_id)
