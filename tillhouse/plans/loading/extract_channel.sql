-- The newest snapshot of v_channel_tr as it is staged. (DuckDB)
SELECT channel_id, channel_desc
FROM v_channel_tr
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM v_channel_tr)
  AND coalesce(length(channel_desc), 0) <= 40
