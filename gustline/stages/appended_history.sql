-- uses: decoded_messages
SELECT station_id, wind_mph, local_time, is_alert FROM decoded_messages
