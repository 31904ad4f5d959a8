-- The state of the keys in every snapshot of every view. (DuckDB)
WITH versions (table_name, snapshot_ts, id_1, id_2, copies) AS (
    SELECT 'v_location_tr', snapshot_ts, loc_id, 0, copies
    FROM (SELECT *, count(*) AS copies FROM v_location_tr GROUP BY ALL)
    UNION ALL
    SELECT 'v_region_tr', snapshot_ts, region_id, 0, copies
    FROM (SELECT *, count(*) AS copies FROM v_region_tr GROUP BY ALL)
    UNION ALL
    SELECT 'v_district_tr', snapshot_ts, district_id, 0, copies
    FROM (SELECT *, count(*) AS copies FROM v_district_tr GROUP BY ALL)
    UNION ALL
    SELECT 'v_channel_tr', snapshot_ts, channel_id, 0, copies
    FROM (SELECT *, count(*) AS copies FROM v_channel_tr GROUP BY ALL)
    UNION ALL
    SELECT 'v_region_loc', snapshot_ts, loc_id, region_id, copies
    FROM (SELECT *, count(*) AS copies FROM v_region_loc GROUP BY ALL)
    UNION ALL
    SELECT 'v_district_loc', snapshot_ts, loc_id, district_id, copies
    FROM (SELECT *, count(*) AS copies FROM v_district_loc GROUP BY ALL)
    UNION ALL
    SELECT 'v_channel_loc', snapshot_ts, loc_id, channel_id, copies
    FROM (SELECT *, count(*) AS copies FROM v_channel_loc GROUP BY ALL)
    UNION ALL
    SELECT 'v_area_tr', snapshot_ts, loc_id, area_id, copies
    FROM (SELECT *, count(*) AS copies FROM v_area_tr GROUP BY ALL)
    UNION ALL
    SELECT 'v_org_loc', snapshot_ts, loc_id, org_id, copies
    FROM (SELECT *, count(*) AS copies FROM v_org_loc GROUP BY ALL)
    UNION ALL
    SELECT 'v_sales_txn_day', snapshot_ts, txn_id, item_id, copies
    FROM (SELECT *, count(*) AS copies FROM v_sales_txn_day GROUP BY ALL)
),
keys AS (
    SELECT table_name, snapshot_ts, id_1, id_2, sum(copies) AS copies, count(*) AS versions
    FROM versions WHERE id_1 IS NOT NULL AND id_2 IS NOT NULL GROUP BY ALL
),
snapshots AS (
    SELECT table_name, snapshot_ts, sum(copies)::BIGINT AS row_count,
           lag(snapshot_ts) OVER (PARTITION BY table_name ORDER BY snapshot_ts) AS previous_ts
    FROM versions GROUP BY table_name, snapshot_ts
),
previous_keys AS (
    SELECT s.table_name, s.snapshot_ts, id_1, id_2, true AS was_there
    FROM snapshots s JOIN keys k ON k.table_name = s.table_name AND k.snapshot_ts = s.previous_ts
)
SELECT table_name, snapshot_ts, row_count,
       (row_count - coalesce(sum(copies), 0))::BIGINT AS null_key_rows,
       count(versions) AS key_count,
       coalesce(sum(copies - versions), 0)::BIGINT AS repeated_rows,
       count(*) FILTER (versions > 1) AS conflicting_keys,
       count(versions) FILTER (was_there IS NULL) AS new_keys,
       count(was_there) FILTER (versions IS NULL) AS missing_keys,
       null_key_rows + repeated_rows + conflicting_keys = 0 AS keys_clean
FROM snapshots
LEFT JOIN (SELECT * FROM keys FULL JOIN previous_keys USING (table_name, snapshot_ts, id_1, id_2))
    USING (table_name, snapshot_ts)
GROUP BY table_name, snapshot_ts, row_count
