-- The newest snapshot of v_location_tr as it is staged. (DuckDB)
SELECT loc_id, loc_name, loc_desc, loc_is_active_flg <> 0 AS loc_is_active, loc_start_date,
       loc_is_open <> 0 AS loc_is_open
FROM v_location_tr
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM v_location_tr)
  AND coalesce(length(loc_name), 0) <= 40
  AND coalesce(length(loc_desc), 0) <= 40
