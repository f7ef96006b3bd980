-- uses: recorded_answers
SELECT station_id, body IS NOT NULL AS answered, http_status, wind_mph, local_time
FROM recorded_answers
WHERE cycle = 0
