-- Every day of every month that a sales line names. (DuckDB)
WITH months AS (
    SELECT DISTINCT date_trunc('month', unnest([txn_dt, business_dt]))::DATE AS month_start
    FROM v_sales_txn_day
),
days AS (
    SELECT month_start,
           unnest(range(month_start, month_start + INTERVAL 1 MONTH, INTERVAL 1 DAY)) AS day_key
    FROM months
)
SELECT day_key, day_key::DATE AS calendar_date, isodow(day_key)::INTEGER AS weekday_no,
       date_trunc('week', day_key)::DATE AS week_start, month_start,
       EXISTS (SELECT 1 FROM v_sales_txn_day WHERE business_dt::DATE = day_key) AS is_trading_day
FROM days
