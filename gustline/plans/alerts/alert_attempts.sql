-- Each alert with what became of the attempts to mail it.
SELECT
    alert_id, recipient, raised_at, count(attempt_id) AS tries,
    count(*) FILTER (reply_code = 250) AS acceptances,
    count(*) FILTER (reply_code BETWEEN 500 AND 599) AS refusals,
    min(epoch_us(attempted_at) - epoch_us(raised_at)) FILTER (reply_code = 250) / 1e6 AS delay
FROM alert_outbox
LEFT JOIN (SELECT DISTINCT * FROM mail_attempts) USING (alert_id)
GROUP BY alert_id, recipient, raised_at
