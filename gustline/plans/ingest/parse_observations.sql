-- uses: typed_responses
SELECT * EXCLUDE (latency_ms, body, doc) FROM typed_responses
