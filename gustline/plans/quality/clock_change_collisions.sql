-- uses: stamped_readings
SELECT
    station_id, local_time, count(*) AS polls,
    min(polled_at) AS first_at, max(polled_at) AS last_at,
    first(wind_mph ORDER BY polled_at, poll_id) AS first_mph,
    last(wind_mph ORDER BY polled_at, poll_id) AS last_mph
FROM stamped_readings
GROUP BY station_id, local_time
HAVING count(DISTINCT floor(epoch(polled_at))) > 1
