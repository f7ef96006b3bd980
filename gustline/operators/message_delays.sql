-- The messages with a real time, and how long after it they arrived. London is 0 or 1 hours ahead.
-- uses: decoded_messages
SELECT
    *,
    list_filter(
        [epoch(reading_time)::BIGINT - 3600, epoch(reading_time)::BIGINT],
        lambda t: timezone('Europe/London', to_timestamp(t)) = reading_time
    ) AS instants,
    floor(epoch(broker_ts))::BIGINT
        - if(instants[-1] <= epoch(broker_ts), instants[-1], instants[1]) AS delay_seconds
FROM decoded_messages
WHERE reading_time IS NOT NULL
