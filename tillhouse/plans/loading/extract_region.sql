-- The newest snapshot of v_region_tr as it is staged. (DuckDB)
SELECT region_id, region_desc
FROM v_region_tr
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM v_region_tr)
  AND coalesce(length(region_desc), 0) <= 40
