SELECT station_id, wind_mph, local_time, is_alert AS old_flag, if(wind_mph > 8, 1, 0) AS new_flag
FROM wind_history
WHERE old_flag <> new_flag
