SELECT station_id, '2024-10-27 01:30:00' AS local_time FROM stations WHERE trim(city, ' ') <> ''
