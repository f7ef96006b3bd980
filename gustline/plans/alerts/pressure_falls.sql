WITH hours AS (
    SELECT
        station_id, floor(epoch(polled_at) / 3600)::BIGINT AS hour,
        min(pressure_mb) FILTER (pressure_mb BETWEEN 850 AND 1100) AS pressure_mb,
        max(wind_mph) FILTER (wind_mph BETWEEN 0 AND 200) AS peak_mph
    FROM (SELECT station_id, polled_at, obs_current.* FROM observations)
    GROUP BY ALL
)
SELECT
    h.station_id, to_timestamp(h.hour * 3600) AS hour_start, h.pressure_mb,
    round((earlier.pressure_mb - h.pressure_mb)::DECIMAL(18, 9), 1)::DOUBLE AS fall_mb,
    h.peak_mph,
    (
        SELECT max(later.peak_mph) FROM hours later
        WHERE later.station_id = h.station_id AND later.hour BETWEEN h.hour + 1 AND h.hour + 3
    ) AS next_peak_mph
FROM hours h
JOIN hours earlier ON earlier.station_id = h.station_id AND earlier.hour = h.hour - 3
WHERE fall_mb >= 3.6
