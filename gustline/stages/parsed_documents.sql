-- uses: typed_responses
SELECT * EXCLUDE (station_id, polled_at, http_status, latency_ms, body, doc)
FROM typed_responses
WHERE body IS NOT NULL
