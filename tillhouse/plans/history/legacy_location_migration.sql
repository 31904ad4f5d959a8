-- The retired and the live location list side by side. (DuckDB)
WITH legacy AS (
    SELECT DISTINCT ON (location_id) location_id, unit_name, stockholding_ind
    FROM legacy_views WHERE view_name = 'V_LOCATION' AND location_id IS NOT NULL
    ORDER BY location_id, snapshot_ts DESC, unit_name, stockholding_ind
),
live AS (
    SELECT DISTINCT ON (loc_id) loc_id, loc_name FROM v_location_tr WHERE loc_id IS NOT NULL
    ORDER BY loc_id, snapshot_ts DESC, loc_name
),
paired AS (
    SELECT *, 'abcdefghijklmnopqrstuvwxyz' AS az FROM legacy FULL JOIN live ON loc_id = location_id
)
SELECT coalesce(paired.loc_id, location_id) AS loc_id, unit_name AS legacy_name, stockholding_ind,
       loc_name,
       CASE WHEN paired.loc_id IS NULL THEN 'legacy_only'
            WHEN location_id IS NULL THEN 'live_only'
            WHEN translate(trim(unit_name, ' '), az, upper(az))
                IS NOT DISTINCT FROM translate(trim(loc_name, ' '), az, upper(az)) THEN 'same'
            ELSE 'renamed' END AS outcome
FROM paired
