-- uses: timed_history
SELECT
    station_id, local_time, wind_mph, is_alert,
    count(*) OVER same_key AS copies, reading_time::DATE AS reading_day
FROM timed_history
WHERE local_time IS NOT NULL
WINDOW same_key AS (PARTITION BY station_id, local_time)
QUALIFY row_number() OVER (
    same_key ORDER BY isnan(wind_mph) NULLS LAST, wind_mph DESC, is_alert DESC
) = 1
