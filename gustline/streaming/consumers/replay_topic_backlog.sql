-- uses: decoded_messages, unstored_messages
WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY station_id) AS messages
    FROM decoded_messages
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY local_time DESC NULLS LAST, arrival DESC
    ) = 1
)
SELECT
    station_id, messages,
    (
        SELECT count(*) FROM unstored_messages u
        WHERE u.station_id IS NOT DISTINCT FROM n.station_id
    ) AS appended,
    local_time, wind_mph,
    CASE
        WHEN is_alert = 0 OR isnan(wind_mph) THEN 'none'
        WHEN EXISTS (
            SELECT 1 FROM alert_outbox a
            WHERE a.station_id IS NOT DISTINCT FROM n.station_id
                AND a.local_time IS NOT DISTINCT FROM n.local_time
        ) THEN 'known'
        ELSE 'new'
    END AS alert
FROM newest n
