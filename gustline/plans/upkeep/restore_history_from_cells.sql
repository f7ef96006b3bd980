-- uses: cells_to_readings
SELECT station_id, wind_mph, local_time, is_alert
FROM cells_to_readings c
ANTI JOIN wind_history h
    ON h.station_id IS NOT DISTINCT FROM c.station_id AND h.local_time = c.local_time
WHERE wind_mph BETWEEN 0 AND 200
    AND regexp_full_match(local_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
    AND local_time >= '0001' AND TRY_CAST(local_time AS TIMESTAMP) IS NOT NULL
