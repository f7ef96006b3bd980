WITH sightings AS (
    SELECT
        station_id, broker_ts AS last_seen,
        lead(broker_ts) OVER (PARTITION BY station_id ORDER BY broker_ts) AS back_at,
        max(broker_ts) OVER () AS topic_end
    FROM wind_messages
)
SELECT station_id, last_seen, back_at
FROM sightings
WHERE station_id IS NOT NULL
    AND epoch_us(coalesce(back_at, topic_end)) - epoch_us(last_seen) > 3600000000
