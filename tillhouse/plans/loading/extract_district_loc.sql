-- The newest snapshot of v_district_loc as it is staged. (DuckDB)
SELECT loc_id, district_id
FROM v_district_loc
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM v_district_loc)
