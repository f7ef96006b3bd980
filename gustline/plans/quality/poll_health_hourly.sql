-- uses: typed_responses
WITH judged AS (
    SELECT
        *,
        CASE
            WHEN body IS NULL THEN 'unanswered'
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_errors'
            WHEN wind_mph IS NULL THEN 'windless'
            WHEN floor(epoch(polled_at)) - last_updated_epoch > 1800 THEN 'stale'
            ELSE 'good'
        END AS outcome
    FROM typed_responses
)
SELECT
    country, to_timestamp(floor(epoch(polled_at) / 3600) * 3600) AS hour_start,
    count(*) AS polls,
    count(*) FILTER (outcome = 'unanswered') AS unanswered,
    count(*) FILTER (outcome = 'http_errors') AS http_errors,
    count(*) FILTER (outcome = 'windless') AS windless,
    count(*) FILTER (outcome = 'stale') AS stale,
    count(*) FILTER (outcome = 'good') AS good,
    list(latency_ms ORDER BY latency_ms)[(95 * count(latency_ms) + 99) // 100] AS p95_latency_ms
FROM judged
LEFT JOIN stations USING (station_id)
GROUP BY 1, 2
