-- Bridge rows that several rows of the next snapshot would update. (DuckDB)
WITH links (table_name, loc_id, parent_id, description, flag, snapshot_ts) AS (
    SELECT 'v_area_tr', * FROM v_area_tr
    UNION ALL SELECT 'v_org_loc', * FROM v_org_loc
    UNION ALL SELECT 'v_region_loc', loc_id, region_id, NULL, NULL, snapshot_ts FROM v_region_loc
    UNION ALL SELECT 'v_channel_loc', loc_id, channel_id, NULL, NULL, snapshot_ts FROM v_channel_loc
    UNION ALL
    SELECT 'v_district_loc', loc_id, district_id, NULL, NULL, snapshot_ts FROM v_district_loc
),
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no,
           dense_rank() OVER (PARTITION BY table_name ORDER BY snapshot_ts) AS step
    FROM links
)
SELECT t.table_name, s.snapshot_ts, t.parent_id, t.loc_id, count(*) AS changed_matches
FROM numbered t
JOIN numbered s ON s.table_name = t.table_name AND s.step = t.step + 1 AND s.parent_id = t.parent_id
WHERE s.loc_id <> t.loc_id OR s.description <> t.description OR s.flag <> t.flag
GROUP BY t.row_no, t.table_name, s.snapshot_ts, t.parent_id, t.loc_id
HAVING count(*) > 1
