-- uses: hourly_winds, placed_stations
WITH near_rows AS (
    SELECT station_id, lat, lon, grid_row
    FROM placed_stations
    JOIN range(-360, 361) r(grid_row) ON grid_row BETWEEN 4 * lat - 1 AND 4 * lat + 1
), reached AS (
    SELECT
        station_id, grid_row, grid_col,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(lat - grid_row / 4) / 2) ** 2
            + cos(radians(lat)) * cos(radians(grid_row / 4))
                * sin(radians(lon - grid_col / 4) / 2) ** 2
        ))) AS km
    FROM (SELECT *, unnest(range(-720, 720)) AS grid_col FROM near_rows)
)
SELECT
    hour_start, grid_row::INT AS grid_row, grid_col::INT AS grid_col, count(*) AS sources,
    sum(mean_mph / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS wind_mph,
    max(peak_mph) AS peak_mph
FROM hourly_winds
JOIN reached USING (station_id)
WHERE km <= 25
GROUP BY 1, 2, 3
