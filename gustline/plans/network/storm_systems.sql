-- uses: hourly_winds, placed_stations, station_distances
WITH RECURSIVE high AS MATERIALIZED (
    SELECT h.*, row_number() OVER (ORDER BY hour_start, station_id) AS id
    FROM hourly_winds h
    JOIN placed_stations USING (station_id)
    WHERE peak_mph > 8
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM high a
    JOIN station_distances d ON d.station_id = a.station_id AND metres <= 25000
    JOIN high b ON b.station_id = d.other_id AND b.hour_start = a.hour_start
    UNION ALL
    SELECT a.id, b.id
    FROM high a
    JOIN high b ON b.station_id = a.station_id AND abs(epoch(a.hour_start - b.hour_start)) = 3600
), reached AS (
    -- Only a point that precedes all of its neighbours can be the first of its storm.
    SELECT id, id AS origin FROM high WHERE id NOT IN (SELECT id FROM links WHERE other < id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE other > origin
)
SELECT
    min(hour_start) AS first_hour, arg_min(station_id, id) AS first_station_id,
    max(hour_start) AS last_hour, count(*) AS points,
    count(DISTINCT station_id) AS station_count, max(peak_mph) AS peak_mph
FROM high
JOIN (SELECT id, min(origin) AS storm FROM reached GROUP BY id) USING (id)
GROUP BY storm
