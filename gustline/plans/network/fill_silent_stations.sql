-- uses: hourly_winds, station_distances
WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM station_distances WHERE metres <= 25000
), valued (station_id, hour_start, wind_mph, round_no, sources)
USING KEY (station_id, hour_start) AS (
    SELECT station_id, hour_start, mean_mph, 0, 0::BIGINT FROM hourly_winds
    UNION ALL
    SELECT other_id, v.hour_start, avg(v.wind_mph), max(v.round_no) + 1, count(*)
    FROM valued v
    JOIN links l ON l.station_id = v.station_id
    ANTI JOIN recurring.valued done
        ON done.station_id = l.other_id AND done.hour_start = v.hour_start
    GROUP BY 1, 2
)
SELECT * FROM valued WHERE round_no > 0
