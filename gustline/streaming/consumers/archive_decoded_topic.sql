-- uses: decoded_messages
SELECT
    msg_partition, msg_offset, station_id, timezone('UTC', broker_ts)::DATE AS arrival_day,
    wind_mph, local_time, is_alert
FROM decoded_messages
