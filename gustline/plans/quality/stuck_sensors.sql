-- uses: clean_readings
WITH marked AS (
    SELECT *, if(wind_mph = lag(wind_mph) OVER w AND t - lag(t) OVER w <= 3600, 0, 1) AS begins
    FROM clean_readings
    WINDOW w AS (PARTITION BY station_id ORDER BY t)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY station_id ORDER BY t) AS run FROM marked
)
SELECT
    station_id, min(reading_time) AS start_time, max(reading_time) AS end_time,
    wind_mph, count(*) AS readings
FROM numbered
GROUP BY station_id, run, wind_mph
HAVING count(*) >= 5 AND max(t) - min(t) >= 7200
