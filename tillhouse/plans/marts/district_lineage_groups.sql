-- Districts joined by chains of shared locations. (DuckDB)
WITH RECURSIVE links AS (
    SELECT DISTINCT loc_id, district_id FROM v_district_loc
    WHERE loc_id IS NOT NULL AND district_id IS NOT NULL
),
neighbours AS (
    SELECT DISTINCT a.district_id, b.district_id AS reached_id
    FROM links a JOIN links b USING (loc_id)
),
reached AS (
    SELECT * FROM neighbours
    UNION
    SELECT r.district_id, n.reached_id
    FROM reached r JOIN neighbours n ON n.district_id = r.reached_id
),
members AS (SELECT district_id, min(reached_id) AS group_id FROM reached GROUP BY district_id),
sizes AS (
    SELECT group_id, count(DISTINCT district_id) AS district_count,
           count(DISTINCT loc_id) AS loc_count
    FROM members JOIN links USING (district_id) GROUP BY group_id
)
SELECT district_id, group_id, district_count, loc_count FROM members JOIN sizes USING (group_id)
