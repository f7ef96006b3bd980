-- uses: decoded_messages
SELECT
    batch_id, station_id,
    count(*) FILTER (wind_mph > 8 AND NOT isnan(wind_mph)) AS missed,
    max(wind_mph) FILTER (NOT isnan(wind_mph)) AS peak_mph,
    last(wind_mph ORDER BY local_time NULLS FIRST, arrival) AS newest_mph,
    max(local_time) AS newest_time
FROM decoded_messages
GROUP BY batch_id, station_id
HAVING missed > 0 AND (newest_mph > 8 AND NOT isnan(newest_mph)) IS NOT TRUE
