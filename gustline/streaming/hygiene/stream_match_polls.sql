-- uses: stamped_readings, decoded_messages
SELECT
    poll_id, p.station_id, count(broker_ts) AS matches,
    min(epoch_us(broker_ts) - epoch_us(polled_at)) // 1000 AS delay_ms
FROM stamped_readings p
LEFT JOIN decoded_messages m
    ON m.station_id = p.station_id AND m.local_time = p.local_time
    AND epoch_us(broker_ts) BETWEEN epoch_us(polled_at) AND epoch_us(polled_at) + 600000000
GROUP BY ALL
