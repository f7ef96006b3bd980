-- uses: clean_readings
WITH linked AS (
    SELECT *, lead(t) OVER w AS next_t, lead(wind_mph) OVER w AS next_mph
    FROM clean_readings
    WINDOW w AS (PARTITION BY station_id ORDER BY t)
), bridged AS (
    SELECT *, unnest(range(floor(t / 600)::BIGINT * 600 + 600, next_t, 600)) AS grid
    FROM linked
    WHERE next_t - t <= 3600
)
SELECT station_id, reading_time AS grid_time, wind_mph, false AS interpolated
FROM linked
WHERE t % 600 = 0
UNION ALL
SELECT
    station_id, make_timestamp(grid * 1000000),
    wind_mph + (next_mph - wind_mph) * (grid - t) / (next_t - t), true
FROM bridged
