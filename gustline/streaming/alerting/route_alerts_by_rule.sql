-- uses: message_readings
SELECT lower(trim(r.recipient, ' ')) AS recipient, station_id, local_time, wind_mph, broker_ts,
    rule_id
FROM message_readings
JOIN alert_rules r USING (station_id)
WHERE local_time IS NOT NULL
    AND broker_ts >= valid_from AND (valid_to IS NULL OR broker_ts < valid_to)
    AND wind_mph > coalesce(threshold_mph, 8)
QUALIFY row_number() OVER (
    PARTITION BY lower(trim(r.recipient, ' ')), station_id, local_time ORDER BY arrival, rule_id
) = 1
