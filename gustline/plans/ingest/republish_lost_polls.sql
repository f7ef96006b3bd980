-- uses: stamped_readings, decoded_messages
SELECT poll_id, station_id, polled_at, wind_mph, local_time
FROM stamped_readings
ANTI JOIN decoded_messages USING (station_id, local_time)
WHERE polled_at >= (SELECT min(broker_ts) FROM wind_messages)
    AND polled_at <= (SELECT max(broker_ts) - INTERVAL 10 MINUTE FROM wind_messages)
