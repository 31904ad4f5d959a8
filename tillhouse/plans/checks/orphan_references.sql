-- Ids that their own view lacks in the same snapshot. (DuckDB)
WITH orphans (table_name, column_name, snapshot_ts, missing_id) AS (
    SELECT 'v_sales_txn_day', 'loc_id', snapshot_ts, loc_id
    FROM v_sales_txn_day ANTI JOIN v_location_tr USING (snapshot_ts, loc_id)
    UNION ALL
    SELECT 'v_region_loc', 'loc_id', snapshot_ts, loc_id
    FROM v_region_loc ANTI JOIN v_location_tr USING (snapshot_ts, loc_id)
    UNION ALL
    SELECT 'v_district_loc', 'loc_id', snapshot_ts, loc_id
    FROM v_district_loc ANTI JOIN v_location_tr USING (snapshot_ts, loc_id)
    UNION ALL
    SELECT 'v_channel_loc', 'loc_id', snapshot_ts, loc_id
    FROM v_channel_loc ANTI JOIN v_location_tr USING (snapshot_ts, loc_id)
    UNION ALL
    SELECT 'v_area_tr', 'loc_id', snapshot_ts, loc_id
    FROM v_area_tr ANTI JOIN v_location_tr USING (snapshot_ts, loc_id)
    UNION ALL
    SELECT 'v_org_loc', 'loc_id', snapshot_ts, loc_id
    FROM v_org_loc ANTI JOIN v_location_tr USING (snapshot_ts, loc_id)
    UNION ALL
    SELECT 'v_region_loc', 'region_id', snapshot_ts, region_id
    FROM v_region_loc ANTI JOIN v_region_tr USING (snapshot_ts, region_id)
    UNION ALL
    SELECT 'v_district_loc', 'district_id', snapshot_ts, district_id
    FROM v_district_loc ANTI JOIN v_district_tr USING (snapshot_ts, district_id)
    UNION ALL
    SELECT 'v_channel_loc', 'channel_id', snapshot_ts, channel_id
    FROM v_channel_loc ANTI JOIN v_channel_tr USING (snapshot_ts, channel_id)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
