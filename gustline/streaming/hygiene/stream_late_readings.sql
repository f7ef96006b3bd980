-- uses: message_delays
SELECT
    msg_partition, msg_offset, station_id, local_time, delay_seconds,
    CASE
        WHEN delay_seconds IS NULL THEN 'skipped'
        WHEN delay_seconds > 600 THEN 'late'
        WHEN delay_seconds < -60 THEN 'future'
    END AS reason
FROM message_delays
WHERE reason IS NOT NULL
