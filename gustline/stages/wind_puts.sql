-- uses: decoded_messages
SELECT
    msg_partition, msg_offset, station_id, local_time AS row_key,
    'cf' AS cell_family, 'wind_mph' AS qualifier,
    if(isnan(wind_mph), 'NaN', wind_mph::VARCHAR) AS cell_value
FROM decoded_messages
WHERE wind_mph IS NOT NULL AND local_time IS NOT NULL
