WITH owned AS (
    SELECT 'wind_history' AS table_name, station_id FROM wind_history
    UNION ALL SELECT 'wind_cells', station_id FROM wind_cells
    UNION ALL SELECT 'observations', station_id FROM observations
    UNION ALL SELECT 'alert_outbox', station_id FROM alert_outbox
    UNION ALL SELECT 'alert_rules', station_id FROM alert_rules
    UNION ALL
    SELECT 'mail_attempts', station_id FROM mail_attempts LEFT JOIN alert_outbox USING (alert_id)
), judged AS (
    SELECT *, station_id IS NULL OR station_id IN (SELECT station_id FROM stations) AS stays
    FROM owned
)
SELECT
    table_name, station_id,
    count(*) FILTER (stays) AS kept_rows, count(*) FILTER (NOT stays) AS archived_rows
FROM judged
GROUP BY table_name, station_id
