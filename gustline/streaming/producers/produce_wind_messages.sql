-- uses: stamped_readings
SELECT station_id, payload FROM stamped_readings
