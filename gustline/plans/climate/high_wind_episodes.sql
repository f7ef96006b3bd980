-- uses: clean_readings
WITH marked AS (
    SELECT
        *, lead(t) OVER w - t AS pause,
        if(lag(wind_mph) OVER w > 8 AND t - lag(t) OVER w <= 3600, 0, 1) AS begins
    FROM clean_readings
    WINDOW w AS (PARTITION BY station_id ORDER BY t)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY station_id ORDER BY t) AS episode
    FROM marked
    WHERE wind_mph > 8
)
SELECT
    station_id, min(reading_time) AS start_time, max(reading_time) AS end_time,
    count(*) AS readings, avg(wind_mph) AS mean_mph, max(wind_mph) AS peak_mph,
    first(reading_time ORDER BY wind_mph DESC, t) AS peak_time,
    arg_max(CASE WHEN pause IS NULL THEN 'open' WHEN pause > 3600 THEN 'gap' ELSE 'calm' END, t)
        AS ended_by
FROM numbered
GROUP BY station_id, episode
