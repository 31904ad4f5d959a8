-- The status of every transaction. (DuckDB)
WITH steps AS (
    SELECT snapshot_ts,
           lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS previous_ts,
           lead(snapshot_ts) OVER (ORDER BY snapshot_ts) AS next_ts
    FROM (SELECT DISTINCT snapshot_ts FROM v_sales_txn_day)
),
last_sightings AS (
    SELECT txn_id, snapshot_ts, max(business_dt)::DATE AS trading_day,
           min(snapshot_ts) OVER (PARTITION BY txn_id) AS first_seen_ts
    FROM v_sales_txn_day WHERE txn_id IS NOT NULL
    GROUP BY txn_id, snapshot_ts
    QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY txn_id)
)
SELECT txn_id, first_seen_ts, snapshot_ts AS last_seen_ts, next_ts IS NOT NULL AS rec_close_flg,
       coalesce(next_ts, TIMESTAMP '2199-12-31 23:59:59.999999') AS rec_end_ts,
       CASE WHEN next_ts IS NULL THEN NULL WHEN next_ts::DATE - trading_day > 42 THEN 'aged_out'
            ELSE 'voided' END AS close_reason
FROM last_sightings JOIN steps USING (snapshot_ts)
