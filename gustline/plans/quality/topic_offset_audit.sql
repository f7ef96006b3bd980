WITH stepped AS (
    SELECT
        msg_partition, msg_offset,
        greatest(msg_offset - lag(msg_offset) OVER in_order - 1, 0) AS hole
    FROM wind_messages
    WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT
    msg_partition, count(DISTINCT msg_offset) AS messages, count(*) - messages AS repeated_rows,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (hole > 0) AS holes, sum(hole)::BIGINT AS missing_offsets,
    max(hole) AS longest_hole
FROM stepped
GROUP BY msg_partition
