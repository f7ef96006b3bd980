SELECT
    alert_id, a.station_id, city, poll_id,
    obs_current.gust_mph AS gust_mph, obs_current.wind_dir AS wind_dir,
    obs_current.pressure_mb AS pressure_mb, obs_current.condition.text AS condition_text
FROM alert_outbox a
LEFT JOIN stations s ON s.station_id = a.station_id
LEFT JOIN observations o
    ON o.station_id = a.station_id AND obs_current IS NOT NULL
    AND polled_at BETWEEN raised_at - INTERVAL 7200 SECOND AND raised_at
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY polled_at DESC, poll_id DESC) = 1
