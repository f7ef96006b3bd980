-- uses: message_readings
WITH profiles AS (
    SELECT station_id, avg(ln(1 + wind_mph)) AS mean, stddev_pop(ln(1 + wind_mph)) AS deviation
    FROM wind_history
    WHERE wind_mph BETWEEN 0 AND 200
    GROUP BY station_id
    HAVING count(*) >= 30 AND count(DISTINCT wind_mph) >= 5
)
SELECT
    msg_partition, msg_offset, station_id, wind_mph,
    (TRY(ln(1 + wind_mph)) - mean) / deviation AS score
FROM message_readings
JOIN profiles USING (station_id)
WHERE abs(score) > 3
