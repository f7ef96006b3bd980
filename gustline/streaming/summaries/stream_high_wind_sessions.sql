-- uses: message_readings
WITH marked AS (
    SELECT *, if(epoch(reading_time - lag(reading_time) OVER in_time) < 2700, 0, 1) AS begins
    FROM message_readings
    WHERE wind_mph > 8 AND reading_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY station_id ORDER BY reading_time)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY station_id ORDER BY reading_time) AS spell FROM marked
)
SELECT
    station_id, min(reading_time) AS start_time, max(reading_time) AS end_time,
    count(*) AS readings, max(wind_mph) AS peak_mph
FROM numbered
GROUP BY station_id, spell
