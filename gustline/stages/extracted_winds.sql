-- uses: stamped_readings
SELECT poll_id, wind_mph FROM stamped_readings
