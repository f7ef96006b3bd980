-- uses: stamped_readings
SELECT station_id, polled_at AS broker_ts, payload FROM stamped_readings
