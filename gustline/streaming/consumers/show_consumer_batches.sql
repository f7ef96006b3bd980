-- uses: decoded_messages, alerting_readings
SELECT
    batch_id, count(*) OVER (PARTITION BY batch_id) AS messages,
    station_id, wind_mph, local_time, is_alert,
    (SELECT count(*) FROM alerting_readings a WHERE a.batch_id = m.batch_id) AS alerting_stations
FROM decoded_messages m
QUALIFY row_number() OVER (
    PARTITION BY batch_id ORDER BY local_time DESC NULLS LAST, arrival DESC
) = 1
