WITH zones AS MATERIALIZED (
    SELECT station_id, tz_id FROM stations WHERE tz_id IN (SELECT name FROM pg_timezone_names())
)
SELECT DISTINCT
    poll_id, station_id,
    strftime(timezone('Europe/London', polled_at), '%Y-%m-%d %H:%M:%S') AS local_time,
    strftime(timezone(tz_id, polled_at), '%Y-%m-%d %H:%M:%S') AS station_time,
    ((epoch(timezone(tz_id, polled_at)) - epoch(polled_at)) / 60)::INT AS offset_minutes
FROM poll_responses
LEFT JOIN zones USING (station_id)
