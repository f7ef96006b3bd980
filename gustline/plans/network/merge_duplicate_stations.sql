-- uses: station_distances
WITH RECURSIVE links AS MATERIALIZED (
    SELECT d.station_id, other_id
    FROM station_distances d
    JOIN stations a ON a.station_id = d.station_id
    JOIN stations b ON b.station_id = d.other_id
    WHERE metres <= 2000 AND nullif(lower(trim(a.city, ' ')), '') = lower(trim(b.city, ' '))
), reached AS (
    SELECT station_id, station_id AS member FROM stations
    UNION
    SELECT r.station_id, other_id FROM reached r JOIN links l ON l.station_id = r.member
)
SELECT station_id, min(member) AS main_station_id, count(*) AS group_size
FROM reached
GROUP BY station_id
