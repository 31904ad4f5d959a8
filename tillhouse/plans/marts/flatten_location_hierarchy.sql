-- Each location of each snapshot with its five parents. (DuckDB)
WITH locations AS (
    SELECT snapshot_ts, loc_id, min(loc_name) AS loc_name
    FROM v_location_tr WHERE loc_id IS NOT NULL GROUP BY ALL
),
regions AS (
    SELECT snapshot_ts, loc_id, region_id, min(region_desc) AS region_desc
    FROM (SELECT snapshot_ts, loc_id, min(region_id) AS region_id
          FROM v_region_loc GROUP BY ALL)
    LEFT JOIN v_region_tr USING (snapshot_ts, region_id) GROUP BY ALL
),
districts AS (
    SELECT snapshot_ts, loc_id, district_id, min(district_desc) AS district_desc
    FROM (SELECT snapshot_ts, loc_id, min(district_id) AS district_id
          FROM v_district_loc GROUP BY ALL)
    LEFT JOIN v_district_tr USING (snapshot_ts, district_id) GROUP BY ALL
),
channels AS (
    SELECT snapshot_ts, loc_id, channel_id, min(channel_desc) AS channel_desc
    FROM (SELECT snapshot_ts, loc_id, min(channel_id) AS channel_id
          FROM v_channel_loc GROUP BY ALL)
    LEFT JOIN v_channel_tr USING (snapshot_ts, channel_id) GROUP BY ALL
),
areas AS (
    SELECT snapshot_ts, loc_id, area_id, min(area_desc) AS area_desc
    FROM (SELECT snapshot_ts, loc_id, min(area_id) AS area_id
          FROM v_area_tr GROUP BY ALL)
    LEFT JOIN v_area_tr USING (snapshot_ts, loc_id, area_id) GROUP BY ALL
),
orgs AS (
    SELECT snapshot_ts, loc_id, org_id, min(org_desc) AS org_desc
    FROM (SELECT snapshot_ts, loc_id, min(org_id) AS org_id
          FROM v_org_loc GROUP BY ALL)
    LEFT JOIN v_org_loc USING (snapshot_ts, loc_id, org_id) GROUP BY ALL
)
SELECT * FROM locations
LEFT JOIN regions USING (snapshot_ts, loc_id)
LEFT JOIN districts USING (snapshot_ts, loc_id)
LEFT JOIN channels USING (snapshot_ts, loc_id)
LEFT JOIN areas USING (snapshot_ts, loc_id)
LEFT JOIN orgs USING (snapshot_ts, loc_id)
