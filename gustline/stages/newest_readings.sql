-- uses: decoded_messages
SELECT batch_id, station_id, wind_mph, local_time
FROM decoded_messages
QUALIFY row_number() OVER (
    PARTITION BY batch_id, station_id ORDER BY local_time DESC NULLS LAST, arrival DESC
) = 1
