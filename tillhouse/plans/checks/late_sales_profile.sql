-- How many runs the new lines of each snapshot had missed. (DuckDB)
WITH arrivals AS (
    SELECT txn_id, item_id, snapshot_ts, min(business_dt)::DATE AS trading_day
    FROM v_sales_txn_day WHERE txn_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY txn_id, item_id, snapshot_ts
    QUALIFY snapshot_ts = min(snapshot_ts) OVER (PARTITION BY txn_id, item_id)
),
runs AS (SELECT DISTINCT snapshot_ts AS run_ts FROM v_sales_txn_day),
late AS (
    SELECT *, (SELECT count(*) FROM runs
               WHERE run_ts < snapshot_ts AND run_ts::DATE > trading_day)::INTEGER AS runs_missed
    FROM arrivals WHERE trading_day IS NOT NULL
)
SELECT snapshot_ts, runs_missed, count(*) AS line_count, count(DISTINCT txn_id) AS txn_count,
       max(snapshot_ts::DATE - trading_day)::INTEGER AS max_age_days
FROM late GROUP BY snapshot_ts, runs_missed
