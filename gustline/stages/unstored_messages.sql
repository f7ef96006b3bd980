-- uses: decoded_messages
SELECT msg_partition, msg_offset, station_id, wind_mph, local_time, is_alert
FROM decoded_messages m
ANTI JOIN wind_history h
    ON h.station_id IS NOT DISTINCT FROM m.station_id AND h.local_time = m.local_time
