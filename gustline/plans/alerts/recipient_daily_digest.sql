WITH per_station AS (
    SELECT
        lower(trim(recipient, ' ')) AS recipient,
        timezone('Europe/London', raised_at)::DATE AS digest_day,
        station_id, count(*) AS n, count(DISTINCT [local_time]) AS times, max(wind_mph) AS peak
    FROM alert_outbox
    GROUP BY 1, 2, 3
)
SELECT
    recipient, digest_day, sum(n)::BIGINT AS alerts, sum(times)::BIGINT AS readings,
    count(station_id) AS station_count, max(peak) AS peak_mph,
    list_filter(list(station_id ORDER BY peak DESC, station_id), lambda s: s IS NOT NULL)[1:3]
        AS top_stations
FROM per_station
GROUP BY recipient, digest_day
