-- The great-circle metres between placed stations, for all pairs up to half a degree of latitude.
-- uses: placed_stations
SELECT
    a.station_id, b.station_id AS other_id,
    2 * 6371000 * asin(least(1, sqrt(
        sin(radians(a.lat - b.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2
    ))) AS metres
FROM placed_stations a
JOIN placed_stations b
    ON b.lat BETWEEN a.lat - 0.5 AND a.lat + 0.5 AND a.station_id <> b.station_id
