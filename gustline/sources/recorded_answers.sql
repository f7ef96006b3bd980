-- What the recorded service answers each station in three cycles, a minute apart.
-- uses: typed_responses
WITH calls AS (
    SELECT station_id, unnest([0, 1, 2]) AS cycle FROM stations WHERE trim(city, ' ') <> ''
), timed AS (
    SELECT *, TIMESTAMPTZ '2024-10-27 01:30:00+00' + to_minutes(cycle) AS called_at FROM calls
)
SELECT
    c.station_id, cycle, called_at, body, wind_mph,
    if(body IS NULL, NULL, r.http_status) AS http_status,
    if(body IS NULL, NULL, timezone('Europe/London', called_at)::VARCHAR) AS local_time
FROM timed c
LEFT JOIN typed_responses r ON r.station_id = c.station_id AND r.polled_at <= called_at
QUALIFY row_number() OVER (
    PARTITION BY c.station_id, cycle ORDER BY polled_at DESC, poll_id DESC
) = 1
