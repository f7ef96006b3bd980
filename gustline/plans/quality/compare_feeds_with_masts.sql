-- uses: clean_readings
WITH masts AS (
    SELECT station_id, local_time, max(wind_mph) AS mast_mph
    FROM mast_readings
    WHERE wind_mph BETWEEN 0 AND 200 AND NOT isnan(wind_mph)
    GROUP BY station_id, local_time
)
SELECT
    r.station_id, count(*) AS compared,
    avg(wind_mph - mast_mph) AS bias_mph, avg(abs(wind_mph - mast_mph)) AS mean_error_mph,
    sum(mast_mph) / nullif(sum(wind_mph), 0) AS correction,
    count(*) FILTER (wind_mph > 8 AND mast_mph <= 8) AS false_highs,
    count(*) FILTER (mast_mph > 8 AND wind_mph <= 8) AS missed_highs
FROM clean_readings r
JOIN masts m
    ON m.station_id = r.station_id AND m.local_time = strftime(reading_time, '%Y-%m-%d %H:%M:%S')
GROUP BY r.station_id
