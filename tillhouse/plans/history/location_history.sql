-- Every version of every location. (DuckDB)
WITH steps AS (
    SELECT snapshot_ts,
           lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS previous_ts,
           lead(snapshot_ts) OVER (ORDER BY snapshot_ts) AS next_ts
    FROM (SELECT DISTINCT snapshot_ts FROM v_location_tr)
),
states AS (
    SELECT DISTINCT ON (loc_id, snapshot_ts) *
    FROM (SELECT loc_id, snapshot_ts, loc_name, loc_desc, loc_is_active_flg <> 0 AS loc_is_active,
                 loc_start_date, loc_is_open <> 0 AS loc_is_open
          FROM v_location_tr WHERE loc_id IS NOT NULL)
    ORDER BY loc_id, snapshot_ts, loc_name, loc_desc, loc_is_active, loc_start_date, loc_is_open
),
islands AS (
    SELECT *, step - row_number() OVER (
        PARTITION BY loc_id, loc_name, loc_desc, loc_is_active, loc_start_date, loc_is_open
        ORDER BY step) AS island
    FROM states
    JOIN (SELECT *, rank() OVER (ORDER BY snapshot_ts) AS step FROM steps) USING (snapshot_ts)
)
SELECT loc_id,
       (row_number() OVER (PARTITION BY loc_id ORDER BY min(snapshot_ts)))::INTEGER AS version_no,
       loc_name, loc_desc, loc_is_active, loc_start_date, loc_is_open,
       min(snapshot_ts) AS valid_from,
       max(coalesce(next_ts, TIMESTAMP '2199-12-31 23:59:59.999999')) AS valid_to,
       bool_or(next_ts IS NULL) AS is_current
FROM islands
GROUP BY loc_id, loc_name, loc_desc, loc_is_active, loc_start_date, loc_is_open, island
