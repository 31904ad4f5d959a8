-- Location-days whose totals a snapshot changed. (DuckDB)
WITH steps AS (
    SELECT snapshot_ts,
           lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS previous_ts,
           lead(snapshot_ts) OVER (ORDER BY snapshot_ts) AS next_ts
    FROM (SELECT DISTINCT snapshot_ts FROM v_sales_txn_day)
),
days AS (
    SELECT snapshot_ts, loc_id, business_dt::DATE AS business_date, count(*) AS lines,
           round(coalesce(sum(sales_amount::DECIMAL(32, 8)), 0), 2)::DOUBLE AS amount
    FROM (SELECT DISTINCT * FROM v_sales_txn_day) GROUP BY ALL
)
SELECT a.snapshot_ts, a.loc_id, a.business_date, b.lines AS lines_before, a.lines AS lines_after,
       b.amount AS amount_before, a.amount AS amount_after
FROM days a
JOIN steps ON steps.snapshot_ts = a.snapshot_ts
JOIN days b
    ON b.snapshot_ts = previous_ts AND b.loc_id = a.loc_id AND b.business_date = a.business_date
WHERE a.lines <> b.lines OR a.amount <> b.amount
