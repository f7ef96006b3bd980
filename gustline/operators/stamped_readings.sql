-- One reading per answered poll, stamped with London time, and its payload.
-- uses: typed_responses
SELECT
    poll_id, station_id, polled_at, wind_mph,
    strftime(timezone('Europe/London', polled_at), '%Y-%m-%d %H:%M:%S') AS local_time,
    concat('{', '"wind_mph":' || wind_mph || ',', '"localtime":"', local_time, '"}') AS payload
FROM typed_responses
WHERE body IS NOT NULL
