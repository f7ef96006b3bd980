-- uses: clean_readings
SELECT
    station_id, reading_time, wind_mph,
    lag(wind_mph) OVER w AS before_mph, lead(wind_mph) OVER w AS after_mph,
    round((wind_mph - greatest(before_mph, after_mph))::DECIMAL(18, 9), 1)::DOUBLE AS excess_mph
FROM clean_readings
WINDOW w AS (PARTITION BY station_id ORDER BY t)
QUALIFY t - lag(t) OVER w <= 3600 AND lead(t) OVER w - t <= 3600 AND excess_mph > 20
