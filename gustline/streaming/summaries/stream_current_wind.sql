-- uses: message_readings
SELECT station_id, reading_time, wind_mph, broker_ts, is_alert
FROM message_readings
WHERE reading_time <= timezone('UTC', broker_ts) + INTERVAL 2 HOUR
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY reading_time DESC, arrival DESC) = 1
