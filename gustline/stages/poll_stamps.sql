-- uses: stamped_readings
SELECT poll_id, polled_at, local_time FROM stamped_readings
