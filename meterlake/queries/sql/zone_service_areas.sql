WITH RECURSIVE zones AS (
    SELECT pulocationid AS zone_id FROM complete_trips
    UNION SELECT dolocationid FROM complete_trips),
ties AS (
    SELECT pulocationid AS zone_id, dolocationid AS main_destination
    FROM complete_trips
    WHERE pulocationid <> dolocationid
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC, dolocationid) = 1),
links(here, there) AS (SELECT * FROM ties UNION SELECT main_destination, zone_id FROM ties),
reached(zone_id, other) AS (
    SELECT zone_id, zone_id FROM zones
    UNION SELECT zone_id, there FROM reached JOIN links ON here = other)
SELECT zone_id, main_destination, min(other) AS area_id, count(*) AS area_zones
FROM reached LEFT JOIN ties USING (zone_id)
GROUP BY ALL
