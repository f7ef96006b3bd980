-- uses: message_readings
WITH periods AS (
    SELECT station_id, if(poll_seconds >= 1, poll_seconds, 60) AS period FROM stations
), calendar AS (
    SELECT
        timezone('UTC', broker_ts)::DATE AS arrival_day,
        min(epoch(broker_ts) % 86400) AS opens, max(epoch(broker_ts) % 86400) AS closes
    FROM wind_messages
    GROUP BY 1
), due AS (
    SELECT *, unnest((SELECT list(calendar) FROM calendar), recursive := true) FROM periods
)
SELECT
    d.station_id, arrival_day,
    (floor(closes / period) - floor(opens / period) + 1)::BIGINT AS expected_slots,
    count(DISTINCT floor(epoch(broker_ts) % 86400 / period)) AS filled_slots,
    filled_slots / expected_slots AS completeness
FROM due d
LEFT JOIN message_readings m
    ON m.station_id = d.station_id AND timezone('UTC', broker_ts)::DATE = arrival_day
GROUP BY 1, 2, 3
