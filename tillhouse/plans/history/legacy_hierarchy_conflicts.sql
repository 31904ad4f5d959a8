-- Units whose parent is missing or contradicts them. (DuckDB)
WITH checked AS (
    SELECT u.snapshot_ts, u.view_name, u.district_id AS unit_id, u.region_id AS parent_id,
           count(p.view_name) AS parents,
           count(p.view_name) FILTER (p.chain_id IS NOT DISTINCT FROM u.chain_id
                                      AND p.area_id IS NOT DISTINCT FROM u.area_id) AS agreeing
    FROM legacy_views u
    LEFT JOIN legacy_views p
        ON p.view_name = 'V_REGION' AND p.snapshot_ts = u.snapshot_ts AND p.region_id = u.region_id
    WHERE u.view_name = 'V_DISTRICT'
    GROUP BY u.snapshot_ts, u.view_name, u.district_id, u.region_id, u.area_id, u.chain_id
    UNION ALL
    SELECT u.snapshot_ts, u.view_name, u.region_id, u.area_id, count(p.view_name),
           count(p.view_name) FILTER (p.chain_id IS NOT DISTINCT FROM u.chain_id)
    FROM legacy_views u
    LEFT JOIN legacy_views p
        ON p.view_name = 'V_AREA' AND p.snapshot_ts = u.snapshot_ts AND p.area_id = u.area_id
    WHERE u.view_name = 'V_REGION'
    GROUP BY u.snapshot_ts, u.view_name, u.region_id, u.area_id, u.chain_id
)
SELECT DISTINCT snapshot_ts, view_name, unit_id, parent_id,
       if(parents = 0, 'no_parent', 'mismatch') AS problem
FROM checked WHERE unit_id IS NOT NULL AND agreeing = 0
