-- uses: stamped_readings, decoded_messages
WITH traced AS (
    SELECT
        poll_id, station_id, local_time, wind_mph,
        EXISTS (
            FROM decoded_messages m
            WHERE m.station_id = p.station_id AND m.local_time = p.local_time
        ) AS on_topic,
        EXISTS (
            FROM wind_history h WHERE h.station_id = p.station_id AND h.local_time = p.local_time
        ) AS in_history,
        EXISTS (
            FROM wind_cells c
            WHERE c.station_id = p.station_id AND c.row_key = encode(p.local_time)
                AND cell_family = 'cf' AND qualifier = 'wind_mph'
        ) AS in_cells,
        EXISTS (
            FROM alert_outbox a WHERE a.station_id = p.station_id AND a.local_time = p.local_time
        ) AS alerted,
        EXISTS (
            FROM alert_outbox a JOIN mail_attempts USING (alert_id)
            WHERE a.station_id = p.station_id AND a.local_time = p.local_time AND reply_code = 250
        ) AS mailed
    FROM stamped_readings p
)
SELECT
    *,
    CASE WHEN wind_mph > 8 AND NOT mailed THEN
        CASE WHEN alerted THEN 'mail' WHEN on_topic THEN 'consumer' ELSE 'producer' END
    END AS lost_at
FROM traced
