SELECT
    msg_partition, count(DISTINCT msg_offset) AS first_start, 0::BIGINT AS restart,
    first_start AS replay
FROM wind_messages
GROUP BY msg_partition
