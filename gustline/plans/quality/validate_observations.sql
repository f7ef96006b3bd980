WITH fields AS (
    SELECT DISTINCT
        poll_id, station_id, obs_location IS NULL AS unplaced,
        obs_current.wind_degree AS degree, obs_current.humidity AS humidity,
        if(isnan(obs_current.wind_mph), NULL, obs_current.wind_mph) AS mph,
        if(isnan(obs_current.wind_kph), NULL, obs_current.wind_kph) AS kph,
        if(isnan(obs_current.temp_c), NULL, obs_current.temp_c) AS temp_c,
        if(isnan(obs_current.temp_f), NULL, obs_current.temp_f) AS temp_f,
        if(isnan(obs_current.gust_mph), NULL, obs_current.gust_mph) AS gust,
        if(isnan(obs_current.pressure_mb), NULL, obs_current.pressure_mb) AS pressure
    FROM observations
), checked AS (
    SELECT
        poll_id, station_id,
        unnest([
            CASE WHEN unplaced THEN 'no_location' END,
            CASE WHEN mph IS NULL THEN 'no_wind' END,
            CASE WHEN mph NOT BETWEEN 0 AND 200 THEN 'wind_range' END,
            CASE WHEN degree NOT BETWEEN 0 AND 360 THEN 'degree_range' END,
            CASE WHEN humidity NOT BETWEEN 0 AND 100 THEN 'humidity_range' END,
            CASE WHEN pressure NOT BETWEEN 850 AND 1100 THEN 'pressure_range' END,
            CASE WHEN abs(kph - 1.609344 * mph) > 0.25 THEN 'wind_units' END,
            CASE WHEN abs(temp_f - (1.8 * temp_c + 32)) > 0.25 THEN 'temp_units' END,
            CASE WHEN gust < mph THEN 'gust_below_wind' END
        ]) AS rule_name
    FROM fields
)
SELECT * FROM checked WHERE rule_name IS NOT NULL
