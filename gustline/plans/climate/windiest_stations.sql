-- uses: clean_readings
WITH daily AS (
    SELECT
        station_id, reading_time::DATE AS reading_day, count(*) AS readings,
        list(wind_mph ORDER BY wind_mph)[(count(*) + 1) // 2] AS median_mph,
        max(wind_mph) AS max_mph
    FROM clean_readings
    GROUP BY 1, 2
)
SELECT
    country, reading_day,
    row_number() OVER (
        PARTITION BY country, reading_day ORDER BY median_mph DESC, max_mph DESC, station_id
    )::INT AS place,
    station_id, city, readings, median_mph, max_mph
FROM daily
JOIN stations USING (station_id)
WHERE country IS NOT NULL AND readings >= 6
QUALIFY place <= 5
