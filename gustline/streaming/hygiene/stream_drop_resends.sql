-- uses: decoded_messages
SELECT msg_partition, msg_offset, station_id, broker_ts
FROM decoded_messages
WINDOW copies AS (PARTITION BY station_id, payload ORDER BY arrival)
QUALIFY payload IS NULL
    OR (epoch_us(broker_ts) - lag(epoch_us(broker_ts)) OVER copies <= 600000000) IS NOT TRUE
