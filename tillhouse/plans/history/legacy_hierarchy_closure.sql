-- Every unit with each of its ancestors. (DuckDB)
WITH RECURSIVE links (snapshot_ts, unit_level, unit_id, ancestor_level, ancestor_id) AS (
    SELECT snapshot_ts, 'district', district_id, 'region', region_id
    FROM legacy_views WHERE view_name = 'V_DISTRICT'
    UNION ALL
    SELECT snapshot_ts, 'region', region_id, 'area', area_id
    FROM legacy_views WHERE view_name = 'V_REGION'
    UNION ALL
    SELECT snapshot_ts, 'area', area_id, 'chain', chain_id
    FROM legacy_views WHERE view_name = 'V_AREA'
),
paths AS (
    SELECT *, 1 AS distance FROM links
    UNION
    SELECT p.snapshot_ts, p.unit_level, p.unit_id, l.ancestor_level, l.ancestor_id, distance + 1
    FROM paths p
    JOIN links l ON l.snapshot_ts = p.snapshot_ts
        AND l.unit_level = p.ancestor_level AND l.unit_id = p.ancestor_id
)
SELECT DISTINCT * FROM paths WHERE unit_id IS NOT NULL AND ancestor_id IS NOT NULL
