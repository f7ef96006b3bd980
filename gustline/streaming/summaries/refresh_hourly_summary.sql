-- uses: clean_readings, message_readings
WITH counted AS (
    SELECT station_id, reading_time, arg_min(wind_mph, arrival) AS wind_mph
    FROM (
        SELECT station_id, reading_time, wind_mph, 0 AS arrival FROM clean_readings
        UNION ALL
        SELECT station_id, reading_time, wind_mph, arrival FROM message_readings
    )
    WHERE reading_time IS NOT NULL
    GROUP BY station_id, reading_time
)
SELECT
    station_id, date_trunc('hour', reading_time) AS hour_start,
    count(*) AS readings, count(*) FILTER (wind_mph > 8) AS high_readings,
    min(wind_mph) AS min_mph, avg(wind_mph) AS mean_mph, max(wind_mph) AS max_mph
FROM counted
GROUP BY ALL
