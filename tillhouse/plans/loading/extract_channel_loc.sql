-- The newest snapshot of v_channel_loc as it is staged. (DuckDB)
SELECT loc_id, channel_id
FROM v_channel_loc
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM v_channel_loc)
