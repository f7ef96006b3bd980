-- uses: alerting_readings
SELECT
    *,
    'alerts@example.com' AS recipient,
    'High Wind Alert' AS subject,
    'High wind speed detected!' AS body
FROM alerting_readings
