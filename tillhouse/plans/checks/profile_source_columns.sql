-- Nulls, distinct values and longest text of every source column. (DuckDB)
WITH cells AS (
    SELECT 'v_location_tr' AS table_name, snapshot_ts::TIMESTAMP AS snapshot_ts, name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM v_location_tr)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (snapshot_ts))))
    UNION ALL
    SELECT 'v_region_tr' AS table_name, snapshot_ts::TIMESTAMP AS snapshot_ts, name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM v_region_tr)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (snapshot_ts))))
    UNION ALL
    SELECT 'v_district_tr' AS table_name, snapshot_ts::TIMESTAMP AS snapshot_ts, name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM v_district_tr)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (snapshot_ts))))
    UNION ALL
    SELECT 'v_channel_tr' AS table_name, snapshot_ts::TIMESTAMP AS snapshot_ts, name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM v_channel_tr)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (snapshot_ts))))
    UNION ALL
    SELECT 'v_area_tr' AS table_name, snapshot_ts::TIMESTAMP AS snapshot_ts, name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM v_area_tr)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (snapshot_ts))))
    UNION ALL
    SELECT 'v_org_loc' AS table_name, snapshot_ts::TIMESTAMP AS snapshot_ts, name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM v_org_loc)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (snapshot_ts))))
    UNION ALL
    SELECT 'v_region_loc' AS table_name, snapshot_ts::TIMESTAMP AS snapshot_ts, name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM v_region_loc)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (snapshot_ts))))
    UNION ALL
    SELECT 'v_district_loc' AS table_name, snapshot_ts::TIMESTAMP AS snapshot_ts, name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM v_district_loc)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (snapshot_ts))))
    UNION ALL
    SELECT 'v_channel_loc' AS table_name, snapshot_ts::TIMESTAMP AS snapshot_ts, name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM v_channel_loc)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (snapshot_ts))))
    UNION ALL
    SELECT 'v_sales_txn_day' AS table_name, snapshot_ts::TIMESTAMP AS snapshot_ts, name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM v_sales_txn_day)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (snapshot_ts))))
)
SELECT cells.table_name, snapshot_ts, column_name, ordinal_position::INTEGER AS column_position,
       count(*) AS row_count,
       count(*) - count(cell) AS null_count,
       count(DISTINCT if(data_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell)) AS distinct_count,
       (max(length(cell)) FILTER (data_type = 'VARCHAR'))::INTEGER AS max_length
FROM cells
JOIN information_schema.columns c ON c.table_name = cells.table_name AND column_name = name
GROUP BY ALL
