-- uses: message_readings
WITH windowed AS (
    SELECT
        station_id, wind_mph,
        time_bucket(INTERVAL 15 MINUTE, reading_time) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM message_readings
    WHERE reading_time IS NOT NULL
)
SELECT
    station_id, window_start, count(*) AS readings, count(*) FILTER (wind_mph > 8) AS high_readings,
    avg(wind_mph) AS mean_mph, max(wind_mph) AS max_mph
FROM windowed
GROUP BY ALL
