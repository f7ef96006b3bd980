-- uses: clean_readings
WITH linked AS (
    SELECT *, lag(wind_mph, 1, 0) OVER (PARTITION BY station_id ORDER BY t) AS before_mph
    FROM clean_readings
)
SELECT
    threshold_mph, count(t) AS high_readings,
    count(*) FILTER (before_mph <= threshold_mph) AS onsets,
    count(DISTINCT (station_id, reading_time::DATE)) FILTER (t IS NOT NULL) AS station_days,
    count(DISTINCT station_id) AS station_count,
    count(t) / (SELECT nullif(count(*), 0) FROM linked) AS high_share
FROM (SELECT unnest([8, 10, 12, 15, 20, 25, 30])::DOUBLE AS threshold_mph)
LEFT JOIN linked ON wind_mph > threshold_mph
GROUP BY threshold_mph
