-- uses: clean_readings
SELECT
    reading_time::DATE AS reading_day,
    CASE grouping(country, region_name, station_id)
        WHEN 0 THEN 'station' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'all'
    END AS grain,
    country, region_name, station_id,
    count(*) AS readings, count(*) FILTER (wind_mph > 8) AS high_readings,
    count(DISTINCT station_id) AS station_count, avg(wind_mph) AS mean_mph, max(wind_mph) AS max_mph
FROM clean_readings
LEFT JOIN stations USING (station_id)
GROUP BY reading_day, ROLLUP (country, region_name, station_id)
