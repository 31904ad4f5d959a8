-- Locations whose sales came before they were listed. (DuckDB)
WITH listed AS (SELECT loc_id, min(snapshot_ts) AS resolved_ts FROM v_location_tr GROUP BY loc_id)
SELECT loc_id, min(snapshot_ts) AS inferred_ts, resolved_ts,
       count(DISTINCT (txn_id, item_id)) FILTER (txn_id IS NOT NULL AND item_id IS NOT NULL
           AND (resolved_ts IS NULL OR snapshot_ts < resolved_ts)) AS waiting_lines
FROM v_sales_txn_day LEFT JOIN listed USING (loc_id)
WHERE loc_id IS NOT NULL
GROUP BY loc_id, resolved_ts
HAVING resolved_ts IS NULL OR resolved_ts > min(snapshot_ts)
