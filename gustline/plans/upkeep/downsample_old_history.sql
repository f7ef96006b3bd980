-- uses: clean_readings
SELECT
    station_id,
    if(reading_time < '2024-10-26', date_trunc('hour', reading_time), reading_time) AS start_time,
    if(reading_time < '2024-10-26', 'hour', 'reading') AS grain,
    count(*) AS readings, count(*) FILTER (wind_mph > 8) AS high_readings,
    avg(wind_mph) AS mean_mph, max(wind_mph) AS max_mph
FROM clean_readings
GROUP BY ALL
