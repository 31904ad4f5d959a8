-- Three or more days without trade between two trading days. (DuckDB)
WITH days AS (
    SELECT loc_id, day, lead(day) OVER (PARTITION BY loc_id ORDER BY day) AS next_day
    FROM (SELECT DISTINCT loc_id, business_dt::DATE AS day FROM v_sales_txn_day)
    WHERE loc_id IS NOT NULL AND day IS NOT NULL
)
SELECT loc_id, day + 1 AS gap_start, next_day - 1 AS gap_end,
       (next_day - day - 1)::INTEGER AS gap_days
FROM days WHERE next_day - day > 3
