-- uses: decoded_messages
SELECT station_id, wind_mph, local_time, is_alert, batch_id, broker_ts, msg_partition, msg_offset
FROM decoded_messages
