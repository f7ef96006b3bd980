WITH messages AS (
    SELECT DISTINCT msg_partition, msg_offset, broker_ts FROM wind_messages
), pairs AS (
    SELECT consumer, unnest((SELECT list(DISTINCT msg_partition) FROM messages)) AS msg_partition
    FROM (SELECT DISTINCT consumer FROM offset_commits)
), commits AS (
    SELECT *, last_offset < lag(last_offset) OVER in_order AS rewound
    FROM offset_commits
    WINDOW in_order AS (PARTITION BY consumer, msg_partition ORDER BY committed_at, commit_id)
), positions AS (
    SELECT
        consumer, msg_partition,
        last(last_offset ORDER BY committed_at, commit_id) AS last_offset,
        count(*) FILTER (rewound) AS rewinds
    FROM pairs
    LEFT JOIN commits USING (consumer, msg_partition)
    GROUP BY ALL
)
SELECT p.*, count(msg_offset) AS lag_messages, min(broker_ts) AS oldest_waiting
FROM positions p
LEFT JOIN messages m
    ON m.msg_partition = p.msg_partition AND (last_offset IS NULL OR msg_offset > last_offset)
GROUP BY ALL
