-- uses: clean_readings
WITH held AS (
    SELECT
        *, least(lead(t, 1, t) OVER (PARTITION BY station_id ORDER BY t) - t, 3600) AS span,
        least(span, epoch(reading_time::DATE + 1)::BIGINT - t) AS today
    FROM clean_readings
), parts AS (
    SELECT station_id, wind_mph, reading_time::DATE AS reading_day, today AS part FROM held
    UNION ALL
    SELECT station_id, wind_mph, reading_time::DATE + 1, span - today FROM held
)
SELECT
    station_id, reading_day, sum(part)::BIGINT AS covered_seconds,
    sum(if(wind_mph > 8, part, 0))::BIGINT AS high_seconds,
    sum(wind_mph * part) / sum(part) AS weighted_mph
FROM parts
WHERE part > 0
GROUP BY station_id, reading_day
