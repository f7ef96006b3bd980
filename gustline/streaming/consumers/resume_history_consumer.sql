-- uses: decoded_messages
WITH positions AS (
    SELECT msg_partition, last(last_offset ORDER BY committed_at, commit_id) AS last_offset
    FROM offset_commits
    WHERE consumer = 'history'
    GROUP BY msg_partition
)
SELECT msg_partition, msg_offset, station_id, wind_mph, local_time, is_alert
FROM decoded_messages m
LEFT JOIN positions USING (msg_partition)
ANTI JOIN wind_history h
    ON h.station_id IS NOT DISTINCT FROM m.station_id AND h.local_time = m.local_time
WHERE last_offset IS NULL OR msg_offset > last_offset
QUALIFY local_time IS NULL OR batch_id = min(batch_id) OVER (PARTITION BY station_id, local_time)
