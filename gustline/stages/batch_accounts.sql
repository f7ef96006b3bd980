-- uses: decoded_messages, alerting_readings
WITH actions AS (
    SELECT batch_id, 1 AS alerted, 0 AS kept FROM alerting_readings
    UNION ALL
    SELECT batch_id, 0, 1
    FROM decoded_messages
    QUALIFY local_time IS NULL
        OR batch_id = min(batch_id) OVER (PARTITION BY station_id, local_time)
)
SELECT batch_id, sum(alerted)::BIGINT AS alerts, sum(kept)::BIGINT AS appended
FROM actions
GROUP BY batch_id
