-- uses: high_wind_episodes
WITH outbox AS (
    SELECT *, date_trunc('second', timezone('Europe/London', raised_at)) AS raised FROM alert_outbox
), episodes AS (
    SELECT * FROM high_wind_episodes
    WHERE end_time >= start_time + INTERVAL 10 MINUTE
        AND end_time >= (SELECT min(raised) FROM outbox)
        AND start_time <= (SELECT max(raised) FROM outbox)
), alerted AS (
    SELECT station_id, alert_id, TRY_CAST(local_time AS TIMESTAMP) AS reading_time
    FROM outbox
    WHERE regexp_full_match(local_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
        AND local_time >= '0001' AND reading_time IS NOT NULL AND station_id IS NOT NULL
), counted AS (
    SELECT
        coalesce(e.station_id, a.station_id) AS station_id,
        count(DISTINCT start_time) AS episodes,
        count(DISTINCT start_time) FILTER (alert_id IS NOT NULL) AS detected,
        count(alert_id) AS alerts,
        count(*) FILTER (start_time IS NULL) AS false_alerts
    FROM episodes e
    FULL JOIN alerted a
        ON a.station_id = e.station_id AND reading_time BETWEEN start_time AND end_time
    GROUP BY ALL
)
SELECT
    *,
    detected / nullif(episodes, 0) AS detection_rate,
    false_alerts / nullif(alerts, 0) AS false_alarm_ratio
FROM counted
