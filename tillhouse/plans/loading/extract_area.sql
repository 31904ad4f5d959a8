-- The newest snapshot of v_area_tr as it is staged. (DuckDB)
SELECT loc_id, area_id, area_desc, area_is_active_flg <> 0 AS area_is_active_flg
FROM v_area_tr
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM v_area_tr)
  AND coalesce(length(area_desc), 0) <= 40
