-- One reading per station and time: the windiest usable row of the history.
-- uses: timed_history
SELECT station_id, reading_time, epoch(reading_time)::BIGINT AS t, max(wind_mph) AS wind_mph
FROM timed_history
WHERE station_id IS NOT NULL AND reading_time IS NOT NULL AND wind_mph BETWEEN 0 AND 200
GROUP BY station_id, reading_time
