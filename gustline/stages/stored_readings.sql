SELECT station_id, wind_mph, local_time, is_alert FROM wind_history
