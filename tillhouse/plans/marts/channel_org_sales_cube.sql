-- Weekly sales by channel and organisation, with subtotals. (DuckDB)
WITH current_lines AS (
    SELECT DISTINCT * FROM v_sales_txn_day
    WHERE txn_id IS NOT NULL AND item_id IS NOT NULL
    QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY txn_id, item_id)
),
channels AS (
    SELECT DISTINCT ON (loc_id) loc_id, channel_id FROM v_channel_loc
    WHERE channel_id IS NOT NULL ORDER BY loc_id, snapshot_ts DESC, channel_id
),
orgs AS (
    SELECT DISTINCT ON (loc_id) loc_id, org_id FROM v_org_loc
    WHERE org_id IS NOT NULL ORDER BY loc_id, snapshot_ts DESC, org_id
)
SELECT date_trunc('week', business_dt)::DATE AS week_start,
       ['channel_org', 'channel', 'org', 'total'][grouping(channel_id, org_id) + 1] AS grain,
       channel_id, org_id, count(DISTINCT txn_id) AS txn_count, count(DISTINCT loc_id) AS loc_count,
       round(coalesce(sum(sales_amount::DECIMAL(32, 8)), 0), 2)::DOUBLE AS sales_amount,
       round(coalesce(sum(sales_discount::DECIMAL(32, 8)), 0), 2)::DOUBLE AS sales_discount
FROM current_lines LEFT JOIN channels USING (loc_id) LEFT JOIN orgs USING (loc_id)
GROUP BY week_start, CUBE (channel_id, org_id)
