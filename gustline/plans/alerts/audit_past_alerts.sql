WITH aged AS (
    SELECT
        alert_id, station_id,
        if(local_time IS NULL, alert_id, first(alert_id) OVER same_key) AS first_alert_id,
        epoch(TRY_CAST(local_time AS TIMESTAMP))::BIGINT AS wall,
        list_filter(
            [wall - 3600, wall],
            lambda t: timezone('Europe/London', to_timestamp(t))::VARCHAR = local_time
        ) AS instants,
        floor(epoch(raised_at))::BIGINT
            - if(instants[-1] <= epoch(raised_at), instants[-1], instants[1]) AS age_seconds
    FROM alert_outbox
    WINDOW same_key AS (PARTITION BY station_id, local_time ORDER BY raised_at, alert_id)
)
SELECT
    alert_id, station_id, first_alert_id, age_seconds,
    CASE
        WHEN first_alert_id <> alert_id THEN 'repeat'
        WHEN age_seconds IS NULL THEN 'undated'
        WHEN age_seconds < 0 THEN 'future'
        WHEN age_seconds > 600 THEN 'stale'
        ELSE 'timely'
    END AS verdict
FROM aged
