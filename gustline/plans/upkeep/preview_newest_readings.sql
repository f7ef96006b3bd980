SELECT
    row_number() OVER (
        ORDER BY local_time DESC NULLS LAST, station_id NULLS LAST,
            wind_mph DESC NULLS LAST, is_alert DESC
    )::INT AS line_no,
    station_id, wind_mph, local_time, is_alert
FROM wind_history
QUALIFY line_no <= 20
