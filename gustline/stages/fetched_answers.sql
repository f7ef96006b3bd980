-- uses: recorded_answers
SELECT station_id, http_status, body FROM recorded_answers WHERE cycle = 0
