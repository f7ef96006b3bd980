-- uses: hourly_winds, station_distances
WITH compared AS (
    SELECT
        a.station_id, a.hour_start, a.peak_mph, count(*) AS neighbours,
        list(b.peak_mph ORDER BY b.peak_mph)[(count(*) + 1) // 2] AS median_mph
    FROM hourly_winds a
    JOIN station_distances d ON d.station_id = a.station_id AND metres <= 25000
    JOIN hourly_winds b ON b.station_id = d.other_id AND b.hour_start = a.hour_start
    GROUP BY 1, 2, 3
)
SELECT
    *, round((peak_mph - median_mph)::DECIMAL(18, 9), 1)::DOUBLE AS gap_mph,
    abs(gap_mph) > 10 AS suspect
FROM compared
WHERE neighbours >= 3
