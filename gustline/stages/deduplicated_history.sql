-- uses: decoded_messages
SELECT station_id, wind_mph, local_time, is_alert
FROM decoded_messages
QUALIFY local_time IS NULL OR batch_id = min(batch_id) OVER (PARTITION BY station_id, local_time)
