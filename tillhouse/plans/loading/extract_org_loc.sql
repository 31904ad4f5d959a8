-- The newest snapshot of v_org_loc as it is staged. (DuckDB)
SELECT loc_id, org_id, org_desc, org_is_active_flg <> 0 AS org_is_active_flag
FROM v_org_loc
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM v_org_loc)
  AND coalesce(length(org_desc), 0) <= 40
