-- Every changed attribute between consecutive snapshots. (DuckDB)
WITH steps AS (
    SELECT snapshot_ts,
           lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS previous_ts,
           lead(snapshot_ts) OVER (ORDER BY snapshot_ts) AS next_ts
    FROM (SELECT DISTINCT snapshot_ts FROM v_location_tr)
),
single AS (
    SELECT * FROM (SELECT DISTINCT * FROM v_location_tr)
    QUALIFY count(*) OVER (PARTITION BY loc_id, snapshot_ts) = 1
),
cells AS (
    SELECT loc_id, snapshot_ts,
           unnest(['loc_name', 'loc_desc', 'loc_is_active_flg', 'loc_start_date', 'loc_is_open'])
               AS column_name,
           unnest([loc_name, loc_desc, loc_is_active_flg::VARCHAR, loc_start_date::VARCHAR,
                   loc_is_open::VARCHAR]) AS cell
    FROM single
)
SELECT a.loc_id, a.snapshot_ts, a.column_name,
       if(a.column_name = 'loc_start_date', b.cell[:19], b.cell) AS old_value,
       if(a.column_name = 'loc_start_date', a.cell[:19], a.cell) AS new_value,
       bool_and(a.cell IS NULL OR b.cell IS NULL) OVER (PARTITION BY a.loc_id, a.snapshot_ts)
           AS missed_by_merge
FROM cells a
JOIN steps ON steps.snapshot_ts = a.snapshot_ts
JOIN cells b
    ON b.snapshot_ts = previous_ts AND b.loc_id = a.loc_id AND b.column_name = a.column_name
WHERE a.cell IS DISTINCT FROM b.cell
