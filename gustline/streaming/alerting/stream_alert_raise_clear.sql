-- uses: message_readings
WITH turns AS (
    SELECT *, if(wind_mph > 8, 'raise', 'clear') AS notice
    FROM message_readings
    WHERE reading_time IS NOT NULL AND (wind_mph > 8 OR wind_mph < 6)
    QUALIFY notice <> lag(notice, 1, 'clear') OVER (PARTITION BY station_id ORDER BY arrival)
)
SELECT
    station_id, row_number() OVER (PARTITION BY station_id ORDER BY arrival) AS notice_no,
    notice, broker_ts, reading_time, wind_mph
FROM turns
