-- Landed location records, typed or with their problem. (DuckDB)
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
location_records AS (
    SELECT *, CASE
        WHEN NOT well_quoted OR len(f) <> 6 THEN 'layout'
        WHEN NOT is_number[1] OR NOT is_time[5] THEN 'value'
        WHEN f[4] NOT IN ('0', '1') OR f[6] NOT IN ('0', '1') THEN 'value'
        WHEN length(f[2]) > 40 OR length(f[3]) > 40 THEN 'length' END AS problem
    FROM records WHERE view_name = 'V_LOCATION_TR'
)
SELECT file_name, line_no, v[1]::DECIMAL(38, 0)::BIGINT AS loc_id, v[2] AS loc_name,
       v[3] AS loc_desc, v[4] = '1' AS loc_is_active, v[5]::TIMESTAMP AS loc_start_date,
       v[6] = '1' AS loc_is_open, problem
FROM (SELECT *, CASE WHEN problem IS NULL THEN f END AS v FROM location_records WHERE line_no > 1)
