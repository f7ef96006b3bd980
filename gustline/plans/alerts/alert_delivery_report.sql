-- uses: alert_attempts
SELECT
    to_timestamp(floor(epoch(raised_at) / 3600) * 3600) AS hour_start,
    count(*) AS alerts,
    count(*) FILTER (acceptances > 0) AS delivered,
    count(*) FILTER (acceptances = 0 AND tries > 0) AS failed,
    count(*) FILTER (tries = 0) AS untried,
    count(*) FILTER (acceptances > 1) AS delivered_twice,
    sum(tries)::BIGINT AS attempts,
    list(delay ORDER BY delay)[(count(delay) + 1) // 2] AS median_delay_seconds,
    max(delay) AS max_delay_seconds
FROM alert_attempts
GROUP BY 1
