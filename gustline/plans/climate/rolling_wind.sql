-- uses: clean_readings
SELECT
    station_id, reading_time, wind_mph, count(*) OVER w AS readings,
    avg(wind_mph) OVER w AS mean_mph, max(wind_mph) OVER w AS max_mph,
    count(*) FILTER (wind_mph > 8) OVER w AS high_readings
FROM clean_readings
WINDOW w AS (PARTITION BY station_id ORDER BY t RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW)
