SELECT DISTINCT station_id, local_time FROM wind_history
