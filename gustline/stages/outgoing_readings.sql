-- uses: stamped_readings
SELECT station_id, wind_mph, local_time FROM stamped_readings
