-- uses: decoded_messages
SELECT station_id, wind_mph, local_time FROM decoded_messages
