-- Sales by the district of the time and the latest district. (DuckDB)
WITH current_lines AS (
    SELECT DISTINCT * FROM v_sales_txn_day
    WHERE txn_id IS NOT NULL AND item_id IS NOT NULL
    QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY txn_id, item_id)
),
assignments AS (
    SELECT loc_id, snapshot_ts AS since, min(district_id) AS district_id
    FROM v_district_loc WHERE district_id IS NOT NULL GROUP BY ALL
),
placed AS (
    SELECT loc_id, sales_amount,
           coalesce(
               (SELECT arg_max(district_id, since) FROM assignments a
                WHERE a.loc_id = l.loc_id AND since <= l.txn_dt),
               (SELECT arg_min(district_id, since) FROM assignments a WHERE a.loc_id = l.loc_id)
           ) AS district_then,
           (SELECT arg_max(district_id, since) FROM assignments a WHERE a.loc_id = l.loc_id)
               AS district_now
    FROM current_lines l
)
SELECT district_then, district_now, count(*) AS line_count, count(DISTINCT loc_id) AS loc_count,
       round(coalesce(sum(sales_amount::DECIMAL(32, 8)), 0), 2)::DOUBLE AS sales_amount
FROM placed GROUP BY district_then, district_now
