-- uses: message_readings
SELECT
    country, region_name, to_timestamp(floor(epoch(broker_ts) / 3600) * 3600) AS hour_start,
    count(DISTINCT station_id) AS reporting,
    count(DISTINCT station_id) FILTER (wind_mph > 8) AS windy,
    max(wind_mph) AS peak_mph
FROM message_readings
JOIN stations USING (station_id)
WHERE country IS NOT NULL AND region_name IS NOT NULL
GROUP BY 1, 2, 3
HAVING windy >= 3 AND 2 * windy > reporting
