-- The header and the faulty records of each landed file. (DuckDB)
WITH records AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') AS well_quoted,
           [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
            FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS f,
           [regexp_full_match(x, '-?[0-9]{1,18}([.][0-9]+)?') FOR x IN f] AS is_number,
           [x >= '0001' AND x IS NOT DISTINCT FROM try_strptime(x, '%Y-%m-%d %H:%M:%S')::VARCHAR
            FOR x IN f] AS is_time
    FROM raw_stage
),
sales_records AS (
    SELECT *, CASE
        WHEN NOT well_quoted OR len(f) <> 10 THEN 'layout'
        WHEN list_contains(is_time[1:2] || is_number[3:5] || is_number[7:10], false) THEN 'value'
        WHEN length(f[6]) > 5 THEN 'length' END AS problem
    FROM records WHERE view_name = 'V_SALES_TXN_DAY'
),
location_records AS (
    SELECT *, CASE
        WHEN NOT well_quoted OR len(f) <> 6 THEN 'layout'
        WHEN NOT is_number[1] OR NOT is_time[5] THEN 'value'
        WHEN f[4] NOT IN ('0', '1') OR f[6] NOT IN ('0', '1') THEN 'value'
        WHEN length(f[2]) > 40 OR length(f[3]) > 40 THEN 'length' END AS problem
    FROM records WHERE view_name = 'V_LOCATION_TR'
)
SELECT view_name, file_name,
       count(*) FILTER (line_no > 1) AS record_count,
       bool_or(line_no = 1 AND strlen(line_text) = length(line_text) AND upper(line_text) = CASE
           WHEN view_name = 'V_LOCATION_TR'
           THEN 'LOC_ID,LOC_NAME,LOC_DESC,LOC_IS_ACTIVE_FLG,LOC_START_DATE,LOC_IS_OPEN'
           ELSE 'TXN_DT,BUSINESS_DT,TXN_ID,ITEM_ID,LOC_ID,TXN_TYP,'
               || 'SALES_AMOUNT,SALES_QUANTITY,SALES_COST,SALES_DISCOUNT' END) AS header_matches,
       count(*) FILTER (line_no > 1 AND problem = 'layout') AS layout_errors,
       count(*) FILTER (line_no > 1 AND problem = 'value') AS value_errors,
       count(*) FILTER (line_no > 1 AND problem = 'length') AS length_errors,
       min(line_no) FILTER (line_no > 1 AND problem IS NOT NULL) AS first_error_line,
       first_error_line IS NULL AS loadable
FROM (SELECT * FROM sales_records UNION ALL SELECT * FROM location_records)
GROUP BY view_name, file_name
