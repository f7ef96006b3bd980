-- uses: decoded_messages
SELECT msg_partition, msg_offset, station_id, broker_ts, wind_mph, local_time, is_alert, batch_id
FROM decoded_messages
