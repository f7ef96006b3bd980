-- uses: hourly_winds, station_distances
SELECT
    a.station_id, b.station_id AS leader_id, count(*) AS hours,
    corr(a.peak_mph, b.peak_mph) AS correlation
FROM hourly_winds a
JOIN station_distances d ON d.station_id = a.station_id AND metres <= 25000
JOIN hourly_winds b ON b.station_id = d.other_id AND b.hour_start = a.hour_start - INTERVAL 1 HOUR
GROUP BY 1, 2
HAVING count(*) >= 24 AND count(DISTINCT a.peak_mph) > 1 AND count(DISTINCT b.peak_mph) > 1
    AND correlation > 0.7
