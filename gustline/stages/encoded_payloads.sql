-- uses: stamped_readings
SELECT poll_id, payload FROM stamped_readings
