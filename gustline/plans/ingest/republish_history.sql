SELECT DISTINCT
    station_id,
    '{' || concat_ws(
        ',',
        '"wind_mph":' || if(isnan(wind_mph), '"NaN"', wind_mph::VARCHAR),
        if(local_time IS NULL, NULL, '"localtime":' || to_json(local_time))
    ) || '}' AS payload
FROM wind_history
