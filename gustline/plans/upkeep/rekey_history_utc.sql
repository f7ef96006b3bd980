-- uses: timed_history
WITH resolved AS (
    SELECT
        *,
        list_filter(
            [to_timestamp(epoch(reading_time) - 3600), to_timestamp(epoch(reading_time))],
            lambda t: timezone('Europe/London', t) = reading_time
        ) AS instants
    FROM timed_history
)
SELECT
    station_id, wind_mph, local_time, instants[1] AS reading_ts,
    if(reading_time IS NULL, 'unreadable', ['skipped', 'exact', 'ambiguous'][len(instants) + 1])
        AS time_status
FROM resolved
