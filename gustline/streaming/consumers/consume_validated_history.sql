-- uses: decoded_messages
WITH judged AS (
    SELECT
        *,
        CASE
            WHEN NOT readable THEN 'unreadable'
            WHEN station_id IS NULL THEN 'no_station'
            WHEN reading_time IS NULL THEN 'bad_time'
            WHEN (wind_mph BETWEEN 0 AND 200) IS NOT TRUE THEN 'bad_wind'
            WHEN EXISTS (
                SELECT 1 FROM wind_history h
                WHERE h.station_id = m.station_id AND h.local_time = m.local_time
            ) THEN 'known'
        END AS refusal
    FROM decoded_messages m
)
SELECT
    msg_partition, msg_offset, station_id,
    coalesce(refusal, if(arrival = min(arrival) OVER same_key, 'stored', 'duplicate')) AS outcome
FROM judged
WINDOW same_key AS (PARTITION BY station_id, local_time, refusal)
