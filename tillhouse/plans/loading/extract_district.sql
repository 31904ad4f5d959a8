-- The newest snapshot of v_district_tr as it is staged. (DuckDB)
SELECT district_id, district_desc
FROM v_district_tr
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM v_district_tr)
  AND coalesce(length(district_desc), 0) <= 40
