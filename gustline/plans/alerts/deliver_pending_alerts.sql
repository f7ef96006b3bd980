-- uses: alert_attempts
SELECT
    alert_id, trim(recipient, ' ') AS recipient, tries AS earlier_attempts,
    CASE WHEN refusals > 0 THEN 'refused' WHEN recipient LIKE '%@%' THEN 'sent' ELSE 'failed' END
        AS outcome
FROM alert_attempts
WHERE acceptances = 0
