-- The newest snapshot of v_region_loc as it is staged. (DuckDB)
SELECT loc_id, region_id
FROM v_region_loc
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM v_region_loc)
