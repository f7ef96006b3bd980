-- uses: typed_responses
WITH candidates AS (
    SELECT poll_id, station_id, polled_at, obs_current.*, true AS archived FROM observations
    UNION ALL BY NAME
    SELECT *, false AS archived FROM typed_responses
)
SELECT
    station_id, last_updated_epoch, poll_id, wind_mph, gust_mph, temp_c,
    CASE
        WHEN archived THEN 'kept'
        WHEN bool_or(archived) OVER same THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM candidates
WHERE last_updated_epoch IS NOT NULL
WINDOW same AS (PARTITION BY station_id, last_updated_epoch)
QUALIFY row_number() OVER (same ORDER BY polled_at DESC, poll_id DESC, archived DESC) = 1
