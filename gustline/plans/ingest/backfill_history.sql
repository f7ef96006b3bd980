WITH candidates AS (
    SELECT
        *, obs_current.wind_mph AS wind_mph,
        strftime(timezone('Europe/London', polled_at), '%Y-%m-%d %H:%M:%S') AS local_time
    FROM observations
)
SELECT station_id, local_time, wind_mph, (wind_mph > 8)::INT AS is_alert, poll_id
FROM candidates
ANTI JOIN wind_history USING (station_id, local_time)
WHERE wind_mph IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, local_time ORDER BY polled_at, poll_id) = 1
