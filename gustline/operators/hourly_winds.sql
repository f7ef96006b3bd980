-- Each station's mean and peak wind per clock hour.
-- uses: clean_readings
SELECT
    station_id, date_trunc('hour', reading_time) AS hour_start,
    avg(wind_mph) AS mean_mph, max(wind_mph) AS peak_mph
FROM clean_readings
GROUP BY ALL
